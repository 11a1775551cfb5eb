"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with a ``text`` column and, where documented, ``doc_id`` and ``source``.
They add their results as columns, overwriting any of the same name. All other columns pass through unchanged.
"""
