"""Entry point for ``python -m changemill`` and ``spark-submit``."""

import sys

from changemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
