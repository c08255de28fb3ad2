"""End-to-end pipelines that turn the raw sheets into all outputs for a publication."""
