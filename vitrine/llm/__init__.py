"""Preparing text corpora for language-model training: tokenizing, filtering, de-duplication, archives."""
