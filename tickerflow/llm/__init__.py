"""Operators that prepare text documents for language-model training."""
