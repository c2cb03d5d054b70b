"""Entry point for ``python -m quarterbook`` and for ``spark-submit``."""

import sys

from quarterbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
