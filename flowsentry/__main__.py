"""CLI entry point for ``python -m flowsentry``."""

import sys

from flowsentry.cli import main

sys.exit(main())
