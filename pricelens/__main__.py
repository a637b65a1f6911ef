import sys

from pricelens.cli import main

sys.exit(main())
