"""``python -m millrace <report> <input> <output> [arguments]``."""

import sys

from millrace.cli import main

sys.exit(main())
