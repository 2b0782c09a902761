"""Entry point for ``python -m tablesync`` and ``spark-submit``."""

import sys

from tablesync.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
