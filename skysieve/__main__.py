"""CLI entry point for ``python -m skysieve`` and ``spark-submit``."""

import sys

from skysieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
