import sys

from staffweave.cli import main

sys.exit(main())
