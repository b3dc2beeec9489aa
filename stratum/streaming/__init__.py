"""Structured Streaming jobs: JSON order files and table streams into lake tables."""
