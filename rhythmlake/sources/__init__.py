"""Readers: stored tables, broker messages and the raw recording archive."""
