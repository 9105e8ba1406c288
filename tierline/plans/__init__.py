"""Whole jobs: each reads given tables, writes its layers and returns a DataFrame."""
