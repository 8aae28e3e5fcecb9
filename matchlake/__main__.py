"""CLI entry point. Run `python -m matchlake --help`, or pass this file to spark-submit."""

from matchlake.cli import main

if __name__ == "__main__":
    main()
