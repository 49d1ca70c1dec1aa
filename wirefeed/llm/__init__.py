"""Preparation of language-model training data: filters, duplicate removal, tokens and packing."""
