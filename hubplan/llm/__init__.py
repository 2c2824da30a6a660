"""Corpus preparation for language-model training: cleaning, de-duplication, search and encoding."""
