"""Operators that clean, measure and lay out text corpora for language-model training."""
