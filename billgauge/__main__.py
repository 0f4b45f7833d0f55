"""Entry point for ``python -m billgauge`` and ``spark-submit``."""

import sys

from billgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
