"""LLM training data preparation: archives, text extraction, filtering, deduplication, scoring and mixing.

The operators take and return DataFrames. ``queries`` applies each of them to a directory of tables. Nothing else in
the library depends on this package.
"""
