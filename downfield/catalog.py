"""Job registry. A job is a public function whose first parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from downfield.plans import (
    audits,
    datasets,
    evaluation,
    extra_features,
    maintenance,
    projections,
    scans,
    steps,
    summaries,
    training,
)
from downfield.streaming import feeds, monitors, players

Job = Callable[..., DataFrame]

_MODULES = (
    datasets,
    training,
    evaluation,
    projections,
    extra_features,
    summaries,
    audits,
    maintenance,
    scans,
    steps,
    feeds,
    players,
    monitors,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in _MODULES for name, job in discover_jobs(module).items()}
