"""Jobs that process sequence variants and copy-number calls across all genes."""
