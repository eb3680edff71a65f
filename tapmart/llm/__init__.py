"""Corpus preprocessing for language-model training: filtering, deduplication, privacy, tokenization and sharding."""
