"""Spark ML models trained on genomic calls."""
