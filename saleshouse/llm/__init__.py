"""Preparing text corpora for language-model training: archives, filters, deduplication, scoring, packing."""
