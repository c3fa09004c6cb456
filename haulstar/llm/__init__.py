"""Preparation of text corpora for language-model training: filtering, deduplication, mixing and
packing. Every operator takes and returns DataFrames."""
