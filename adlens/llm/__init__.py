"""Operators for preparing text and vector collections as language-model training data."""
