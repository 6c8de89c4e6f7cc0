"""Corpus preparation for language-model training: scoring, matching, sharding, packing and encoding of texts."""
