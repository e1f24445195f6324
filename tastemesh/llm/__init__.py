"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing.

Nothing else in the library depends on this subpackage. Its operators read only the columns they
document, so extra input columns cannot cause name collisions.
"""
