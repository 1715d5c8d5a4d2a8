"""Entry point for `python -m basketlift` and `spark-submit`."""

import sys

from basketlift.cli import main

if __name__ == "__main__":
    sys.exit(main())
