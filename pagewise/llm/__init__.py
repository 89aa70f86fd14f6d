"""Operators for preparing training text: filtering, near-duplicate search, tokenizing, packing."""
