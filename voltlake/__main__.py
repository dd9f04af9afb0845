import sys

from voltlake.cli import main

sys.exit(main())
