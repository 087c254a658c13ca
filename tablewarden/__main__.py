import sys

from tablewarden.cli import main

sys.exit(main())
