"""Structured Streaming jobs for the change feed and incoming CSV exports."""
