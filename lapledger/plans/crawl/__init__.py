"""Extracts raw race classifications from stored wiki pages."""
