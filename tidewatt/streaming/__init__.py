"""Structured Streaming maintenance of the curated tables."""
