"""Readers and writers with fixed schemas: nothing is inferred."""
