"""Entry point for ``python -m gridshift`` and ``spark-submit``."""

import sys

from gridshift.cli import main

if __name__ == "__main__":
    sys.exit(main())
