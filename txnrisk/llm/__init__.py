"""Preparation of text corpora for language-model training.

Operators for large document and web-page collections: quality scoring,
duplicate and near-duplicate removal, benchmark decontamination, URL filtering,
archive conversion, tokenization and sharding. Each module holds one operator
with a general interface; ``queries`` applies them to the standard tables.
"""
