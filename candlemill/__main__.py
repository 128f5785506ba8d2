"""Entry point for ``python -m candlemill <job>``. This file can also be passed to ``spark-submit``."""

import sys

from candlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
