"""CLI entry point for ``python -m recordlens`` and ``spark-submit``."""

from recordlens.cli import main

if __name__ == "__main__":
    main()
