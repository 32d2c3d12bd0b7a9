"""Corpus preparation for language-model training: filters, de-duplication, tokenization, search and archives.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a corpus folder (``documents``, ``pages``, ``benchmark``, ``labels``,
``embeddings``).  Nothing else in the library depends on this subpackage.
"""
