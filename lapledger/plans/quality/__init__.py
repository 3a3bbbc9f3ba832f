"""Data quality checks on the row feeds: missing, duplicate or mismatched rows, and rows the merge silently drops."""
