"""Incremental versions of the reports with Structured Streaming."""
