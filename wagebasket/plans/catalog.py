"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wagebasket.plans import (
    details,
    estimates,
    follow_ups,
    marts,
    matching,
    questions,
    streams,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        marts,
        questions,
        follow_ups,
        details,
        matching,
        estimates,
        upkeep,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def writes_tables(job_name: str) -> bool:
    """Return whether the job takes a ``target`` folder."""
    return "target" in inspect.signature(JOBS[job_name]).parameters
