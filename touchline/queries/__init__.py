"""Named queries over a folder of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also accept ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from touchline.queries import (
    analytics,
    feeds,
    forecasts,
    log_upkeep,
    model,
    quality,
    releases,
    serving,
)

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feeds,
        model,
        log_upkeep,
        quality,
        releases,
        serving,
        analytics,
        forecasts,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
