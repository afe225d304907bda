"""Readers and writers for landed files, API pages and the lake."""
