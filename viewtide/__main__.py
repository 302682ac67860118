import sys

from viewtide.cli import main

sys.exit(main())
