"""Restartable Structured Streaming jobs that keep the stored tables up to date."""
