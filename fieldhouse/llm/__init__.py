"""Operators for preparing text and vectors for language-model training.

Every module holds one operator with its general interface and the query that applies it to the
`documents` or `embeddings` table. Nothing outside this package imports it.
"""
