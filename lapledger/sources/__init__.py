"""Readers for raw inputs, and readers and writers for output tables."""
