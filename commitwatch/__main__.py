import sys

from commitwatch.cli import main

sys.exit(main())
