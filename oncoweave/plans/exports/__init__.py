"""Exports of raw or decoded study tables, as DataFrames and as delimited files."""
