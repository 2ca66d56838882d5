"""Entry point for ``python -m tracegap`` and ``spark-submit``."""

import sys

from tracegap.cli import main

sys.exit(main())
