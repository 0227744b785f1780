"""Readers for raw tables, sheet exports and change feeds, each with a declared schema."""
