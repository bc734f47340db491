"""Text corpus preprocessing for language model training: extract, filter, deduplicate, score, tokenize, archive.

The operators expect fixed column names (``doc_id`` and ``text``; ``page_id``, ``url`` and ``html``; ``vec_id`` and
``embedding``). ``queries`` applies each operator to a data directory. Nothing else in the library imports this package.
"""
