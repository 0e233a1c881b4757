"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames: language identification, duplicate
sentence spans, near-duplicate documents, toxicity, token files, repeated byte strings, exact
nearest vectors, source mixing, SentencePiece encoding and quality rules. ``queries`` binds them to
the tables of a folder. Nothing outside this package imports it.
"""
