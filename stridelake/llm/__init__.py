"""Preparing text corpora for language-model training.

Near-duplicate search, line and passage deduplication, quality rules,
tokenisation, packing and fingerprints over a ``documents`` table
(``doc_id``, ``text``), and rules over page addresses. Each module holds one
operator as a ``DataFrame -> DataFrame`` function; ``jobs`` holds the runnable
queries over a folder of tables.
"""
