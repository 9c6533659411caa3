import sys

from offercast.cli import main

sys.exit(main())
