"""Operators that clean, score and mix text corpora for language-model training."""
