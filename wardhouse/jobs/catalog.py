"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardhouse.jobs import (
    estimates,
    fetching,
    histories,
    loading,
    publishing,
    quality,
    reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        fetching,
        loading,
        histories,
        publishing,
        quality,
        reports,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
