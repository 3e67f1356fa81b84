"""Operators for preparing language-model training data: tokens, packing, near-duplicates, languages, vectors."""
