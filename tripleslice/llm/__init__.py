"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator; :mod:`tripleslice.llm.jobs` applies them to a
folder of Parquet tables.
"""
