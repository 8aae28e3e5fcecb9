"""Operators that turn a text corpus into training data for language models.

They filter, deduplicate, decontaminate, tokenize and pack documents. See `README.md` in this directory for an overview.
Nothing else in the library imports this package.
"""
