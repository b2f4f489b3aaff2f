"""Reusable query patterns that are resistant to data skew."""
