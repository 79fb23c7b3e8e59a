import sys

from duewatch.cli import main

sys.exit(main())
