"""Relational building blocks: deduplication, zone joins, cleaning and data tests."""
