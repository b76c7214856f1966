"""Relational building blocks: conforming, quality rules, joins, deduplication, sinks."""
