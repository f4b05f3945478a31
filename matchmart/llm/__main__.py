"""Run a corpus job from the command line: ``python -m matchmart.llm JOB FOLDER [options]``."""

from matchmart.cli import main, get_public_functions
from matchmart.llm import jobs

main(jobs={job.__name__: job for job in get_public_functions(jobs)})
