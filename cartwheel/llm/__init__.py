"""Operators for preparing language-model training data: scoring, filtering, near-duplicate
search, archives, tokenisation and benchmark decontamination."""
