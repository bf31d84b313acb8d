"""Prepare text for training language models: filter, deduplicate, pseudonymise, format, tokenise, shard and search.

The operators take and return DataFrames. Nothing else in the library imports this package.
"""
