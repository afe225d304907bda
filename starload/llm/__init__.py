"""Operators for preparing language-model training data: dedup, mixing, scoring, formatting, encoding."""
