"""Readers for the input tables and the single-file text report sink."""
