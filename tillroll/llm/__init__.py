"""Operators that prepare training data: scoring, filtering, matching, packing and storing texts."""
