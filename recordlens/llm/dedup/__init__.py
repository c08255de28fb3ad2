"""Detect and remove duplicate documents, passages, lines and vectors."""
