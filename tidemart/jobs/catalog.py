"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemart.jobs import (
    governance,
    increments,
    landing,
    merges,
    predictions,
    project,
    quality,
    revenue,
    staging,
    streams,
    usage,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    staging,
    project,
    landing,
    merges,
    increments,
    quality,
    governance,
    revenue,
    usage,
    streams,
    predictions,
)

# Register every public function defined in these modules as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
