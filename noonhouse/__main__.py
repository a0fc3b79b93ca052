"""Entry point for ``python -m noonhouse`` and ``spark-submit``."""

import sys

from noonhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
