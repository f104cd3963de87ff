"""Assembled reports, batch jobs and the named query catalog."""
