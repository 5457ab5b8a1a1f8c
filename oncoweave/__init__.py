"""Spark jobs that build exports, record linkages and reports from coded tumor study tables."""
