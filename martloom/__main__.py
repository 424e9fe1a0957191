"""Entry point for ``python -m martloom`` and ``spark-submit``."""

import sys

from martloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
