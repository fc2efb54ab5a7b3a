import sys

from clickflow.cli import main

sys.exit(main())
