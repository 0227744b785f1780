"""CLI entry point. Run with `python -m tallydesk`, or pass this file to spark-submit."""

import sys

from tallydesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
