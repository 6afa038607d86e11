"""``python -m cityreach.llm``: run one of the text jobs."""

import sys

from cityreach.catalog import get_module_jobs
from cityreach.cli import main
from cityreach.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(queries)))
