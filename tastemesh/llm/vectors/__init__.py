"""Near-duplicate detection and neighbor search over embeddings."""
