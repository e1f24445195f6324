"""Trained document and paragraph classifiers."""
