"""Preparation of text corpora for language-model training.

Each module is one operator on DataFrames: duplicates (exact, by words, by
vectors), language, toxicity, licence notices, page text, web archives,
byte-level tokens, token counts, packing into training sequences, spelling variants
and periodic runs of words.
"""
