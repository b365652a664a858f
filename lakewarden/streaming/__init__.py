"""Structured Streaming jobs that keep bronze, run history and metric totals current."""
