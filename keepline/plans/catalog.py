"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keepline.plans import (
    evaluation,
    features,
    monitoring,
    quality,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        quality,
        features,
        training,
        evaluation,
        scoring,
        monitoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
