"""Command line: ``python -m eventshare.llm JOB DATA_DIR [options]``."""

from eventshare.cli import main
from eventshare.llm import jobs
from eventshare.plans.catalog import get_module_jobs

if __name__ == "__main__":
    main(
        jobs=get_module_jobs(jobs),
        purpose="Prepare a text corpus for training language models.",
    )
