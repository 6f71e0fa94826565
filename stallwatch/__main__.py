"""CLI entry point for ``python -m stallwatch`` and ``spark-submit``."""

from stallwatch.cli import main

if __name__ == "__main__":
    main()
