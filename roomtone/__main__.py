"""CLI entry point for ``python -m roomtone`` and ``spark-submit``."""

from roomtone.cli import main

if __name__ == "__main__":
    main()
