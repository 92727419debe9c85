"""Run a corpus job by name: ``python -m bistrolake.llm near_dedup --data <folder> --output <folder>``."""

from bistrolake.__main__ import main
from bistrolake.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
