"""Readers for files, CSV exports and external systems."""
