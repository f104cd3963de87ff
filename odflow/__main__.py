"""Command-line entry point: ``python -m odflow --task TASK ...`` (see ``odflow.cli``)."""

import sys

from odflow.cli import main

sys.exit(main())
