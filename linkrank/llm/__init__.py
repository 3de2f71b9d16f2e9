"""Preparation of language-model training text, one operator per module."""
