"""Operators for preparing text corpora: filtering, deduplication, tokenization, search.

Each module holds one operator with a general interface over DataFrames and the
job that applies it to the standard tables. Nothing else in the library imports
this package.
"""
