"""CLI entry point for ``python -m tidemart`` and ``spark-submit``."""

import sys

from tidemart.cli import main

sys.exit(main())
