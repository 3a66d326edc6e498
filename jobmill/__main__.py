"""CLI entry point for `python -m jobmill` and `spark-submit jobmill/__main__.py`."""

import sys

from jobmill.cli import main

sys.exit(main())
