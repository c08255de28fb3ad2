"""Geometry operations on the town layer."""
