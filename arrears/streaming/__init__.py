"""Structured Streaming jobs over the card and loan message feeds."""
