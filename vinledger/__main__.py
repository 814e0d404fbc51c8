"""Entry point for `python -m vinledger` and `spark-submit vinledger/__main__.py`."""

import sys

from vinledger.cli import main

sys.exit(main())
