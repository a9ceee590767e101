"""Run a corpus job with `python -m churnledger.llm JOB DATA_DIR`."""

from churnledger.cli import main
from churnledger.jobs import jobs_in

if __name__ == "__main__":
    main(jobs=jobs_in("churnledger.llm.jobs"))
