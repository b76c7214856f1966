"""Operators that prepare text corpora, web pages and conversations for training language models."""
