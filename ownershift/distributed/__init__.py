"""Skew-resistant joins, rankings and graph traversals."""
