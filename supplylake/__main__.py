import sys

from supplylake.cli import main

sys.exit(main())
