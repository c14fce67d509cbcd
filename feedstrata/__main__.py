"""Entry point for ``python -m feedstrata`` and ``spark-submit feedstrata/__main__.py``."""

import sys

from feedstrata.cli import main

sys.exit(main())
