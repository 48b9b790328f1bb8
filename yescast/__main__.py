"""Entry point for ``python -m yescast`` and ``spark-submit``."""

import sys

from yescast.cli import main

if __name__ == "__main__":
    sys.exit(main())
