"""Entry point for ``python -m chartledger`` and ``spark-submit``."""

import sys

from chartledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
