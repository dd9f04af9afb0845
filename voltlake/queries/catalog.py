"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltlake.queries import (
    end_to_end,
    files,
    planning,
    quality,
    registrations,
    repairs,
    reports,
    stations,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        end_to_end,
        files,
        registrations,
        stations,
        reports,
        quality,
        repairs,
        planning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
