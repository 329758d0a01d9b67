from vitalshift.cli import main
from vitalshift.llm import jobs
from vitalshift.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
