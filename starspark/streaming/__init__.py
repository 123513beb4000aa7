"""Structured Streaming forms of the order-line mirror and the fact load."""
