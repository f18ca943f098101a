"""Operators that clean, score, deduplicate, shard and encode text for training language models."""
