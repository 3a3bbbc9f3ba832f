"""Builds the driver table and stop summaries from the timing service's stored JSON responses."""
