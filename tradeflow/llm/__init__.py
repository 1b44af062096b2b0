"""Preparing text corpora for training language models: archives, filters, duplicates, mixing."""
