"""Table layout optimizations that reduce scans and shuffles in other jobs."""
