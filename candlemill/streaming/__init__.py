"""Structured Streaming jobs that keep tables up to date, handling late and duplicate rows."""
