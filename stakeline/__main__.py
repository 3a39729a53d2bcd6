"""Entry point for ``python -m stakeline`` and for ``spark-submit``."""

import sys

from stakeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
