"""Batch jobs. Each takes a SparkSession and a study directory, and returns a DataFrame."""
