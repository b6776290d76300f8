"""Batch jobs that write output. Each publishes atomically and is safe to rerun."""
