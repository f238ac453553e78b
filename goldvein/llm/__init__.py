"""Operators that clean, score, deduplicate, pack and shard text collections for
language-model training."""
