"""CLI entry point for `python -m colsieve` and spark-submit."""

from colsieve.cli import main

main()
