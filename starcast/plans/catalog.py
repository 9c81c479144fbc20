"""Registry of all jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starcast.plans import (
    cf_evaluation,
    collaborative,
    features,
    hybrid,
    ingestion,
    maintenance,
    ratings,
    similarity,
    streams,
    trees,
)

_JOB_MODULES = [
    hybrid,
    trees,
    collaborative,
    cf_evaluation,
    similarity,
    features,
    ratings,
    ingestion,
    maintenance,
    streams,
]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules by name, in definition order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
