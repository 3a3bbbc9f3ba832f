"""Spark jobs that turn raw motor-racing pages, API responses, CSV files and row feeds into clean, joined tables."""

__version__ = "0.1.0"
