"""Prepare text corpora for language-model training: filtering, deduplication and encoding.

The operators take DataFrames of documents with `doc_id` and `text` columns. They build on the
library's shared helpers; nothing else in the library depends on them.
"""
