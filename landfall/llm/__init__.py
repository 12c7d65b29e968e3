"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with an integer `doc_id` column and a `text` column. The rest of the library
does not depend on this package.
"""
