"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to a data
folder with production parameters. Nothing else in the library imports this package.
"""
