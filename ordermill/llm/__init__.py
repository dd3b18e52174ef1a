"""LLM training data preparation: extract, filter, deduplicate, mix, shard and encode text.

Nothing else in the library imports this subpackage.
"""
