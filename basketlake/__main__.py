"""Entry point for ``python -m basketlake`` and ``spark-submit basketlake/__main__.py``."""

import sys

from basketlake.cli import main

sys.exit(main())
