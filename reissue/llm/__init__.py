"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and
ignores all other columns regardless of name. A *word* is a run of characters other than space and U+0009 to U+000D.
"""
