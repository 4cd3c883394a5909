"""Relational building blocks: joins, deduplication, windows and ordering."""
