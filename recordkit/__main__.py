"""Command line: ``python -m recordkit <job> --input ... --output ...``."""

import sys

from recordkit.launcher import main

sys.exit(main())
