"""Operators that turn a corpus of documents into training data.

Each module holds one operator over DataFrames; ``queries`` applies them to
whole tables.  Nothing else in the library depends on this subpackage.
"""
