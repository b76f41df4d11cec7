import sys

from tallyhouse.llm.cli import main

sys.exit(main())
