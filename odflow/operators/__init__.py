"""Cleaning, lookup, counting and measuring steps, each ``DataFrame -> DataFrame``."""
