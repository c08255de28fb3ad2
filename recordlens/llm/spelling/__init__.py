"""Vocabulary extraction and spelling variant detection for a corpus."""
