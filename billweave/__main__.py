"""CLI entry point for ``python -m billweave`` and ``spark-submit``."""

import sys

from billweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
