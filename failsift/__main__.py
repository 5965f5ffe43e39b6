"""Entry point for ``python -m failsift`` and ``spark-submit``."""

import sys

from failsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
