"""CLI entry point for ``python -m stayscope`` and ``spark-submit``."""

from stayscope.cli import main

main()
