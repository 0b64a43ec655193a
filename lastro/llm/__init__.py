"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unlike the rest, it runs numpy and Arrow code inside tasks.

All operators share these conventions. A null text is an empty text. An empty table gives an empty result. Columns
that an operator does not know are left alone, and an input column that has the name of a result column is replaced.
"""
