import sys

from adstrata.cli import main

sys.exit(main())
