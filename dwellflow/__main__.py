"""CLI entry point for ``python -m dwellflow`` and spark-submit."""

from dwellflow.cli import main

if __name__ == "__main__":
    main()
