"""Pipelines that compose the operators and write tables, and per-query jobs over a table folder."""
