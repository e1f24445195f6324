"""Tokenization, token counting and sequence packing."""
