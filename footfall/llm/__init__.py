"""Preparing text corpora for training language models: cleaning, de-duplicating, mixing and encoding documents."""
