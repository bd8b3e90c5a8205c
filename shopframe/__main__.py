import sys

from shopframe.cli import main

sys.exit(main())
