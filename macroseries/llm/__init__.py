"""Preparation of text corpora for language-model training: deduplication, filters,
mixing, packing, tokenised output, chat formatting and vector search."""
