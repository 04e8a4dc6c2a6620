"""Operators for preparing language-model training data; see README.md in this folder."""
