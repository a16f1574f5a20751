"""CLI entry point. Run with `python -m truestars` or pass this file to spark-submit."""

import sys

from truestars.cli import main

sys.exit(main())
