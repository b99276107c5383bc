"""CLI entry point: `python -m cartload <job> --inputs <folder> --output <folder> ...`. Also works with spark-submit."""

from __future__ import annotations

from cartload.cli import main

if __name__ == "__main__":
    main()
