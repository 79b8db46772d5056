"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, below it, the
job that applies the operator to a ``documents`` table (doc_id, text, lang, source,
n_chars) and returns a digest of the result.
"""
