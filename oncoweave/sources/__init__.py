"""Readers for study tables, their column metadata and saved server responses."""
