from farmtally.cli import main
from farmtally.jobs import discover_jobs
from farmtally.llm import jobs

main(jobs=discover_jobs(jobs))
