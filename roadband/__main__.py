import sys

from roadband.cli import main

sys.exit(main())
