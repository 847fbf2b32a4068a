"""Registry of the shop's jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martsmith.plans import (
    audits,
    builds,
    history,
    incremental,
    landing,
    learning,
    marts,
    reports,
    staging,
    star,
    vault,
    web,
)
from martsmith.streaming import customers, orders, page_views
from martsmith.streaming import star as live_star

_LOADING_MODULES = (builds, landing, staging, marts, history, incremental, web, vault)
_ANALYSIS_MODULES = (star, reports, audits, learning)
_STREAMING_MODULES = (orders, customers, page_views, live_star)


def _is_job(function: Callable) -> bool:
    """Return whether the required parameters are exactly ``spark`` and ``source_dir``."""
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == [
        "spark",
        "source_dir",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_LOADING_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and not name.startswith("_") and _is_job(function)
}
