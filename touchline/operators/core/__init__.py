"""Relational building blocks that are robust to key skew."""
