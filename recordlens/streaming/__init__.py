"""Streaming jobs that update outputs incrementally, reusing the batch jobs' transformations."""
