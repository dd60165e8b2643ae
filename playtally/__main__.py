"""CLI entry point for `python -m playtally`."""

from playtally.cli import main

main()
