"""CLI entry point for ``python -m shelfword`` and ``spark-submit``."""

import sys

from shelfword.cli import main

if __name__ == "__main__":
    sys.exit(main())
