"""Ingestion, export and profiling of the manually transcribed sheets."""
