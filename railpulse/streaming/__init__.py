"""Structured Streaming jobs over movement files arriving in a landing folder."""
