"""Whole jobs: design matrices, model specs and splits, ingest, screens and fits."""
