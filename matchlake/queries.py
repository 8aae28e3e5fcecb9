"""Registry of named queries for the command line and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import queries as reports
from matchlake.models import queries as models
from matchlake.operators import queries as tables
from matchlake.plans import queries as jobs
from matchlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a SparkSession and a snapshot folder."""
    return {
        name: function
        for module in (tables, jobs, reports, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
