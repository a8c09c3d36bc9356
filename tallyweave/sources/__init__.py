"""Readers and writers for the text formats and for stored tables."""
