"""Streaming reports backfilled from historical landed data."""
