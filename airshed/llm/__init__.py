"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with the columns `doc_id` and `text`. This package requires the optional
`llm` extra; the rest of the library does not depend on it.
"""
