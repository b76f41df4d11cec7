"""Linear trend forecasts of monthly totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.measures import ratio, total, totals


def trend_forecast(
    order_lines: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    as_of: date,
    horizon: int = 3,
) -> DataFrame:
    """Fit a least-squares trend to each group's monthly totals and forecast the next ``horizon`` months.

    Every series runs from the table's first month to the month of ``as_of``; rows after ``as_of`` are ignored.
    Missing months count as 0 and contribute nothing to the sums, so no gap filling is needed.
    """
    history = order_lines.filter(F.col("order_date") <= as_of)
    as_of_month = month_index(F.lit(as_of))
    first_month = history.agg(month_index(F.min("order_date"))).scalar()
    group_stats = (
        history.groupBy(*group_cols, (month_index() - as_of_month).alias("offset"))
        .agg(*totals(*measures))
        .groupBy(*group_cols)
        .agg(
            *totals(*measures),
            *(
                total(F.col("offset") * F.col(name)).alias(f"timed_{name}")
                for name in measures
            ),
        )
        .withColumn("n_months", (as_of_month - first_month + 1).cast("double"))
        .withColumn("offset", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    )
    n_months = F.col("n_months")
    mean_offset = (1 - n_months) / 2

    def forecast_measure(name: str) -> Column:
        slope = ratio(
            F.col(f"timed_{name}") - mean_offset * F.col(name),
            n_months * (n_months * n_months - 1) / 12,
        )
        return (F.col(name) / n_months + slope * (F.col("offset") - mean_offset)).alias(
            f"forecast_{name}"
        )

    return group_stats.select(
        *group_cols,
        format_month(as_of_month + F.col("offset")).alias("forecast_month"),
        *map(forecast_measure, measures),
    )
