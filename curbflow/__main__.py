"""CLI entry point for ``python -m curbflow`` and ``spark-submit``."""

from curbflow.cli import main

if __name__ == "__main__":
    main()
