"""Corpus preparation for language-model training: dedup, filtering, scoring, packing.

Each module holds one operator as functions on DataFrames, plus the named query
that applies it to a folder of tables.  Nothing else in the library imports
this package.
"""
