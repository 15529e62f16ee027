import sys

from tillbook.cli import main
from tillbook.llm.jobs import JOBS

sys.exit(main(offered=JOBS))
