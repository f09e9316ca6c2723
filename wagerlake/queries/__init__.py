"""Built-in reports. Each is a function taking a SparkSession and a directory of Parquet tables.

Date-dependent reports also take ``ReportDates``, which defaults to the first half of 2024. Reports
that write tables use a temporary warehouse. Results with a row per bet or player are not sorted.
``sql/<name>.sql`` is a reference SQL implementation used to cross-check a report.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wagerlake.queries import (
    experiments,
    jobs,
    models,
    players,
    quality,
    revenue,
    trading,
)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in reports, keyed by name."""
    return {
        name: function
        for module in (revenue, players, trading, experiments, quality, jobs, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB queries over the source tables, keyed by report name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (resources.files(__package__) / "sql").iterdir()
    }
