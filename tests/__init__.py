"""Test suite for recordlens."""
