"""Operators that prepare a text corpus for training a language model.

They take DataFrames with a BIGINT ``doc_id`` and a STRING ``text``. Nothing else in the library
depends on this package.
"""
