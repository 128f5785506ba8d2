"""Data sources and sinks: stored tables, landed downloads, JSON logs and databases."""
