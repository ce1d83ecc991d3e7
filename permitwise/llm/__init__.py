"""Preparing text corpora for model training: search, filtering, mixing and packed output."""
