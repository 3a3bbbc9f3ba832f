"""Merges the pit stop and result row feeds."""
