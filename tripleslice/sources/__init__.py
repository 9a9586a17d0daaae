"""Readers and writers for triple dumps (N-Triples, CSV, TSV) and entity lists."""
