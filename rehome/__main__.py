"""CLI entry point for ``python -m rehome`` and ``spark-submit``."""

from rehome.cli import main

if __name__ == "__main__":
    main()
