"""Converts raw stops, result cells and register entries into typed rows, regardless of ingestion path."""
