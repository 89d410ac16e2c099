"""Entry point for ``python -m namesieve`` and ``spark-submit``."""

import sys

from namesieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
