"""CLI entry point. Run ``python -m farelake`` or pass this file to ``spark-submit``."""

import sys

from farelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
