"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    anomalies,
    dashboard,
    estimates,
    live,
    loading,
    maintenance,
    profiling,
    profit,
    quality,
    reports,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading,
        maintenance,
        quality,
        profiling,
        dashboard,
        reports,
        anomalies,
        profit,
        estimates,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
