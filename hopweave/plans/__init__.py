"""Utilities for long query plans: lineage truncation and concurrent execution."""
