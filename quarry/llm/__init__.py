"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and the named query that
applies it to the ``documents`` or ``embeddings`` table of a folder.
"""
