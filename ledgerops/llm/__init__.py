"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames: main-text
extraction, source mixing, secret scans, URL filtering, packed token ids,
quality rules, near-duplicate detection of texts and of vectors, token counts,
sequence packing, manifests of hashes, chat formatting and texts with a middle to
fill in. ``jobs`` applies each of them to a folder of tables.
"""
