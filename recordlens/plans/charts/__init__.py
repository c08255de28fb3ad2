"""Pipelines that compute chart data."""
