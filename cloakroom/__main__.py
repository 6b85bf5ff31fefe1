"""CLI entry point for ``python -m cloakroom`` and ``spark-submit``."""

import sys

from cloakroom.cli import main

if __name__ == "__main__":
    sys.exit(main())
