"""Telecom analytics: calls, churn, support tickets and family plans."""
