"""Relational building blocks: counting, merging, ranking and range matching."""
