"""Predefined jobs over a dataset directory, each a function of ``(spark, data_dir)``.

Jobs that write persistent tables also take ``output_dir``. All other output goes to a new
subdirectory of the Spark session's checkpoint directory. Most jobs are defined alongside their
reference SQL; see ``plans.sql``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    customers,
    devices,
    estimates,
    exports,
    maintenance,
    navigation,
    orders,
    predictions,
    quality,
    referrers,
    sessions,
    shopping,
    streams,
    timeouts,
)

TOPIC_MODULES = (
    maintenance,
    quality,
    exports,
    sessions,
    orders,
    timeouts,
    devices,
    customers,
    referrers,
    shopping,
    navigation,
    estimates,
    predictions,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of the topic modules), keyed by name."""
    return {
        name: job
        for module in TOPIC_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL that specifies ``job``'s output, or None if SQL cannot express it."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
