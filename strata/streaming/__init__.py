"""Structured Streaming loads of landed files and appended rows."""
