"""Structured Streaming jobs that keep the stored tables and statistics current as rows
arrive."""
