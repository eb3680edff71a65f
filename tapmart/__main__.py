"""CLI entry point for ``python -m tapmart`` and ``spark-submit``."""

import sys

from tapmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
