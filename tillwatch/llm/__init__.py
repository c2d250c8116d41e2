"""Prepare text corpora for training language models: filter, deduplicate, redact, mix and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this package.
"""
