"""Entry point for ``python -m cotaste`` and for ``spark-submit``."""

import sys

from cotaste.cli import main

sys.exit(main())
