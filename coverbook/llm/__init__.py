"""Prepare a text corpus for training language models: inspect, deduplicate, mix, pack and shard.

The operators take a DataFrame of documents with ``doc_id`` and ``text``; some also need ``lang`` or
``source``. Nothing else in the library depends on this package.
"""
