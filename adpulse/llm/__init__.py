"""Preparing text for training language models: quality, duplicates, personal data,
languages, mixtures, tokens, chat formatting and shard layouts.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables of a
folder.  Modules of this package may use the general helpers of the library, but nothing
outside it depends on it.
"""
