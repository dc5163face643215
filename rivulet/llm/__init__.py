"""Preparing text corpora for language-model training.

Each module is one operator over Spark DataFrames: exact and near deduplication of texts,
near-duplicate vectors, web archives, source mixing, toxicity and quality scores, sharding,
licence scans and byte-level tokenizing. ``queries`` applies them to the tables of a folder.
"""
