"""Column-level building blocks: distances, text parsing and report formatting."""
