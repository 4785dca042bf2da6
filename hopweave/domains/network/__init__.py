"""Failure impact analysis for load balancers and service nodes."""
