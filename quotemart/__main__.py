"""CLI entry point for ``python -m quotemart`` and ``spark-submit``."""

import sys

from quotemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
