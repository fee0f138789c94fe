"""CLI entry point for ``python -m mealdesk`` and ``spark-submit``."""

import sys

from mealdesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
