"""Entry point for `python -m ladderworks` and for spark-submit."""

import sys

from ladderworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
