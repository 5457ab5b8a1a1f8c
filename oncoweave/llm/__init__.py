"""Operators that prepare text corpora for training language models.

They take document DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else
in the library depends on this package.
"""
