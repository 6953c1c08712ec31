"""Registry of named queries for the CLI and tests. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayscope.models import queries as models
from stayscope.plans import queries as plans
from stayscope.quality import queries as quality
from stayscope.reports import queries as reports
from stayscope.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, quality, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
