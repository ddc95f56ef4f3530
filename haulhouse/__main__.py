"""Entry point for ``python -m haulhouse`` and for ``spark-submit``."""

import sys

from haulhouse.cli import main

sys.exit(main())
