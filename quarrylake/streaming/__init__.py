"""Structured Streaming jobs that keep current views and daily tables up to date."""
