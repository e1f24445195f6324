"""Audience similarity and collaborative filtering over user-item ratings, on Spark."""

__version__ = "0.1.0"
