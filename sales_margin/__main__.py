"""Entry point for ``python -m sales_margin`` and ``spark-submit``."""

import sys

from sales_margin.cli import main

if __name__ == "__main__":
    sys.exit(main())
