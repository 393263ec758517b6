"""CLI entry point for ``python -m tallyward`` and ``spark-submit``."""

from tallyward.cli import main

if __name__ == "__main__":
    main()
