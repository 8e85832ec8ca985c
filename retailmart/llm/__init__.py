"""Operators that prepare text for training language models: deduplication, quality, tokens, packing, archives."""
