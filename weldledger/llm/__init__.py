"""Operators for preparing text corpora: duplicates, contamination, quality, tokens, mixing, search.

Each module holds one operator on DataFrames; ``queries`` applies them to
stored tables.  Nothing else in the library imports this package.
"""
