"""Relational building blocks shared by the metrics."""
