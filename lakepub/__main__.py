"""Entry point for ``python -m lakepub`` and ``spark-submit``."""

import sys

from lakepub.cli import main

if __name__ == "__main__":
    sys.exit(main())
