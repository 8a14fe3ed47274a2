"""Preparation of text for language-model training: quality, language, duplicates, secrets, packing, search."""
