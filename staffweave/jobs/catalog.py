"""Job registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staffweave.jobs import (
    backfills,
    changes,
    cleaning,
    costs,
    dedup,
    ingest,
    integration,
    learning,
    matching,
    org,
    profiling,
    quality,
    rehearsals,
    reports,
)

_MODULES = (
    integration,
    rehearsals,
    ingest,
    cleaning,
    dedup,
    matching,
    quality,
    reports,
    costs,
    changes,
    backfills,
    org,
    profiling,
    learning,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
