import sys

from palitan.cli import main

sys.exit(main())
