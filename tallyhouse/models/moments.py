"""Helpers for the ``moments`` struct, which holds a row count and column means, minima, maxima and covariances."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, Row, WindowSpec
from pyspark.sql import functions as F


def moments_struct(
    columns: Sequence[str],
    n_rows: Column,
    mean: Callable[[str], Column] = F.avg,
    covariance: Callable[[str, str], Column] = F.covar_pop,
    least: Callable[[str], Column] = F.min,
    greatest: Callable[[str], Column] = F.max,
) -> Column:
    """Build the ``moments`` struct, using Spark's unweighted aggregate functions by default."""
    return F.struct(
        n_rows.alias("n_rows"),
        *(mean(name).alias(f"mean_{name}") for name in columns),
        *(least(name).alias(f"min_{name}") for name in columns),
        *(greatest(name).alias(f"max_{name}") for name in columns),
        *(
            covariance(a, b).alias(f"cov_{a}_{b}")
            for a, b in combinations_with_replacement(sorted(columns), 2)
        ),
    ).alias("moments")


def mean_of(moments: Column | Row, name: str) -> Column | float:
    return moments[f"mean_{name}"]


def covariance_of(moments: Column | Row, a: str, b: str) -> Column | float:
    return moments[f"cov_{min(a, b)}_{max(a, b)}"]


def varies(moments: Column | Row, name: str) -> Column | bool:
    """Check whether a column is non-constant. Uses min and max, as a constant's computed variance may be nonzero."""
    return moments[f"min_{name}"] < moments[f"max_{name}"]


def cumulative_moments(
    moments: Column, columns: Sequence[str], window: WindowSpec
) -> Column:
    """Merge per-group moments into cumulative moments over ``window``, which must start at the first row."""
    n_rows = F.sum(moments.n_rows).over(window)

    def weighted_mean(value: Column) -> Column:
        return F.sum(moments.n_rows * value).over(window) / n_rows

    # Center on the first group's means so that large means do not cause precision loss in the covariances.
    origin = {name: F.first(mean_of(moments, name)).over(window) for name in columns}
    shift = {
        name: F.coalesce(mean_of(moments, name) - origin[name], F.lit(0.0))
        for name in columns
    }
    mean_shift = {name: weighted_mean(shift[name]) for name in columns}

    def covariance(a: str, b: str) -> Column:
        return (
            weighted_mean(covariance_of(moments, a, b) + shift[a] * shift[b])
            - mean_shift[a] * mean_shift[b]
        )

    return moments_struct(
        columns,
        F.coalesce(n_rows, F.lit(0)),
        mean=lambda name: origin[name] + mean_shift[name],
        covariance=covariance,
        least=lambda name: F.min(moments[f"min_{name}"]).over(window),
        greatest=lambda name: F.max(moments[f"max_{name}"]).over(window),
    )
