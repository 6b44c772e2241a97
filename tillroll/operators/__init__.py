"""Relational building blocks: cleaning, normalisation, merging, ranking and checks."""
