"""Preparation of language-model training data: tokens, duplicates, personal data, toxicity, packing, search."""
