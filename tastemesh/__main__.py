"""Entry point for ``python -m tastemesh`` and ``spark-submit``."""

import sys

from tastemesh.cli import main

if __name__ == "__main__":
    sys.exit(main())
