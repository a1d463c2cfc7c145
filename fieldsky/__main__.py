"""Entry point for ``python -m fieldsky``."""

import sys

from fieldsky.cli import main

sys.exit(main())
