"""Entry point for `python -m searoom`."""

import sys

from searoom.cli import main

sys.exit(main())
