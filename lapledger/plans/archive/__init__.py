"""Builds the merged table from a folder of per-race CSV files written by earlier runs."""
