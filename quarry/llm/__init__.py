"""Preparation of text corpora for training language models: de-duplication, filtering, mixing, output."""
