"""Structured Streaming jobs over a live feed of position reports."""
