"""Structured Streaming jobs over the unit report feed."""
