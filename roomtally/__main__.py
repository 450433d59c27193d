"""CLI entry point: ``python -m roomtally --help``."""

import sys

from roomtally.cli import main

sys.exit(main())
