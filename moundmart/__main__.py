"""CLI entry point for `python -m moundmart` and spark-submit."""

from moundmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
