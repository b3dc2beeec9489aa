"""Reading and writing source tables and lake tables."""
