"""CLI entry point. Run ``python -m wardpulse`` or pass this file to ``spark-submit``."""

import sys

from wardpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
