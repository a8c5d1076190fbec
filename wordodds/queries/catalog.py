"""Discovery of the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wordodds.queries import (
    classification,
    corpus,
    estimates,
    evaluation,
    inspection,
    maintenance,
    saved,
    selection,
    training,
    variants,
)

MODULES = (
    corpus,
    training,
    classification,
    evaluation,
    selection,
    inspection,
    variants,
    saved,
    maintenance,
    estimates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name and in module order."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
