"""The main report: markers, subtype, copy numbers and variants in one row per biopsy."""
