"""CLI entry point for `python -m staylake` and `spark-submit staylake/__main__.py`."""

import sys

from staylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
