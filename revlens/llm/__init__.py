"""Preparation of text corpora for language-model training: rules, classifiers, duplicates, tokens, packing."""
