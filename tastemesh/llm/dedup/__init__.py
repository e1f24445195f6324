"""Deduplication of repeated lines and near-duplicate documents."""
