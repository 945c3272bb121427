import sys

from erario.cli import main

sys.exit(main())
