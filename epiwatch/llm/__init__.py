"""Operators for preparing text corpora as language-model training data."""
