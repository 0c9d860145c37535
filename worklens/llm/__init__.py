"""Operators that clean, deduplicate and mix text corpora for language-model training."""
