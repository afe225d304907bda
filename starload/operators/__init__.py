"""Relational operators of the warehouse loader."""
