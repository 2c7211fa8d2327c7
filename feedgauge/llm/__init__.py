"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace
unless an operator specifies otherwise. Nothing else in the library depends on this package.
"""
