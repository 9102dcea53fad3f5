"""Readers for the landed tables and message feeds, and table sinks."""
