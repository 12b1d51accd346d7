"""Schemas and column helpers shared by all operators."""
