"""``python -m millwatch.llm JOB DATA_DIR`` runs one of the corpus jobs."""

from millwatch.cli import run_job_cli
from millwatch.llm.jobs import JOBS

if __name__ == "__main__":
    run_job_cli(JOBS, "python -m millwatch.llm")
