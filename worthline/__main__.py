"""CLI entry point for `python -m worthline` and spark-submit."""

import sys

from worthline.cli import main

if __name__ == "__main__":
    sys.exit(main())
