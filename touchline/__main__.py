"""CLI entry point for ``python -m touchline`` and ``spark-submit``."""

import sys

from touchline.cli import main

sys.exit(main())
