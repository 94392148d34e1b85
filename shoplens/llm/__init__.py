"""Operators for preparing text corpora: search, deduplication, filters, language, tokens, packing and web archives.

Each module holds one operator with a general interface, and a function of
``(spark, data_dir)`` that applies it to the corpus tables ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html).
"""
