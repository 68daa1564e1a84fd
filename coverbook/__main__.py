"""Entry point for ``python -m coverbook`` and ``spark-submit``."""

import sys

from coverbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
