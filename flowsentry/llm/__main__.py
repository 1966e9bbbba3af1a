"""Entry point for ``python -m flowsentry.llm``."""

import sys

from flowsentry.llm.cli import main

sys.exit(main())
