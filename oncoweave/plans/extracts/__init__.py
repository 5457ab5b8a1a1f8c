"""Extracts that apply one step of an export, the linkage or the main report to a whole table.

They show how each step transforms the data, and serve as starting points for ad hoc analysis.
"""
