import sys

from epistrata.cli import main

sys.exit(main())
