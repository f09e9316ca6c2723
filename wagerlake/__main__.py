import sys

from wagerlake.cli import main

sys.exit(main())
