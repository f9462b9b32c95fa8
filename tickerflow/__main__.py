"""Command-line entry: python -m tickerflow JOB --tables DIR --out PATH."""

from tickerflow.cli import main

main()
