"""``python -m reelfactor.llm COMMAND``: exposes each function in ``queries`` as a CLI command."""

from reelfactor.cli import main
from reelfactor.llm import queries

JOBS = {
    name.replace("_", "-"): job
    for name, job in vars(queries).items()
    if getattr(job, "__module__", None) == queries.__name__
}

if __name__ == "__main__":
    main(jobs=JOBS)
