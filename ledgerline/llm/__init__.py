"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and
the registered query that applies it to a whole table.  Nothing outside this
subpackage imports it.
"""
