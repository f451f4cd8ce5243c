"""Structured Streaming jobs. Each produces the same rows as its batch equivalent."""
