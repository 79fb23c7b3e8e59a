"""CLI entry point for the corpus jobs: ``python -m duewatch.llm <job> <data_dir> [options]``."""

import sys

from duewatch.cli import main
from duewatch.llm import jobs

sys.exit(main(modules=[jobs]))
