"""Data quality checks for the keys, codes and values that the reports rely on."""
