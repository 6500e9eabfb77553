"""Operators for preparing large text corpora: search, deduplication, language, tokens, shards and mixes.

Each module holds one operator and the job that applies it to a ``documents`` (or
``embeddings``) table. Documents have the columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``; operators read the columns they name and ignore others.
"""
