"""Readers for the input tables. Each validates its source against the declared schema."""
