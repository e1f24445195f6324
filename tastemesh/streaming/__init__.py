"""Structured Streaming jobs that update tables and models, and resume from checkpoints."""
