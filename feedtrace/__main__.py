"""Entry point for ``python -m feedtrace`` and ``spark-submit``."""

import sys

from feedtrace.cli import main

sys.exit(main())
