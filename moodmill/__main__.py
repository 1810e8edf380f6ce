import sys

from moodmill.cli import main

sys.exit(main())
