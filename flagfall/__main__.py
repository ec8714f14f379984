"""CLI entry point for ``python -m flagfall`` and ``spark-submit flagfall/__main__.py``."""

import sys

from flagfall.cli import main

sys.exit(main())
