"""Reading the raw exports with fixed schemas."""
