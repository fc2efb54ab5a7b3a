"""Preparing text corpora for language-model training: filtering, deduplication, tokenising and packing."""
