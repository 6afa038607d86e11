"""Entry point for ``python -m cityreach`` and ``spark-submit``."""

import sys

from cityreach.cli import main

if __name__ == "__main__":
    sys.exit(main())
