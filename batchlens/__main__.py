"""``python -m batchlens``: see :mod:`batchlens.plans.cli`."""

import sys

from batchlens.plans.cli import main

sys.exit(main())
