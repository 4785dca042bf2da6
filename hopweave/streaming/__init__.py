"""Streaming jobs that write to the same tables as the batch jobs."""
