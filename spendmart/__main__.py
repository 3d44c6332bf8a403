"""CLI entry point for ``python -m spendmart`` and ``spark-submit``."""

import sys

from spendmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
