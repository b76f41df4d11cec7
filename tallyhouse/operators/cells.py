"""Aggregations over many dashboard filter settings at once.

A *cell* is one combination of category, region, segment and month. Every filter setting selects whole
cells, so order lines are pre-aggregated by cell and only the aggregated rows fan out to the settings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.measures import line_totals, merged_line_totals
from tallyhouse.functions.text import null_if_empty
from tallyhouse.operators.joins import MaterializedLookup, join_null_safe

CELL_COLUMNS = ("category", "region", "segment", "month_no")

# The bit that each filter sets in ``all_mask`` when its value is "all".
FILTER_BITS = {"category": 8, "region": 4, "segment": 2, "order_month": 1}
FILTER_SETTING_COLUMNS = ("all_mask", *FILTER_BITS)
_N_MASKS = 2 ** len(FILTER_BITS)


def cell_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_totals`` per cell and add ``order_month``. Supports streaming DataFrames."""
    return (
        lines.select("*", month_index())
        .groupBy(*CELL_COLUMNS)
        .agg(*line_totals())
        .select("*", format_month())
    )


class FilterSelections:
    """Maps order lines to all matching filter settings, or only to those of the saved views in ``views_df``.

    ``totals`` has one row per setting that matches at least one line, with its ``FILTER_SETTING_COLUMNS``
    (null for a filter set to "all"), ``setting_no`` and ``line_totals``. ``cells`` holds the
    ``cell_totals`` keyed by ``cell_no``, which is also added to ``lines``.
    """

    def __init__(self, lines: DataFrame, views_df: DataFrame | None = None) -> None:
        cell_lookup = MaterializedLookup(
            cell_totals(lines).withColumn("cell_no", F.monotonically_increasing_id()),
            "cells",
        )
        self.cells = cell_lookup.rows
        self.lines = cell_lookup.add_to(
            lines.select("*", month_index()), CELL_COLUMNS, "cell_no"
        )

        cell_masks_df = self.cells.withColumn(
            "all_mask", F.explode(F.sequence(F.lit(0), F.lit(_N_MASKS - 1)))
        )
        cell_settings_df = cell_masks_df.withColumns(
            {
                name: F.when(F.col("all_mask").bitwiseAND(bit) == 0, F.col(name))
                for name, bit in FILTER_BITS.items()
            }
        )
        if views_df is not None:
            cell_settings_df = join_null_safe(
                cell_settings_df,
                view_settings(views_df),
                FILTER_SETTING_COLUMNS,
                "left_semi",
            )
        totals_df = cell_settings_df.groupBy(*FILTER_SETTING_COLUMNS).agg(
            F.min("cell_no").alias("first_cell"), *merged_line_totals()
        )
        # For a given mask, each cell belongs to one setting, so (mask, first cell) is a unique key.
        totals_df = totals_df.withColumn(
            "setting_no", F.col("first_cell") * _N_MASKS + F.col("all_mask")
        )
        self._members = MaterializedLookup(
            join_null_safe(
                cell_settings_df.select("cell_no", *FILTER_SETTING_COLUMNS),
                totals_df,
                FILTER_SETTING_COLUMNS,
            ),
            "settings",
        )
        self.totals = self._members.rows.filter(
            F.col("cell_no") == F.col("first_cell")
        ).drop("cell_no", "first_cell")

    def spread(self, df: DataFrame) -> DataFrame:
        """Join on ``cell_no`` to fan out each row to every ``setting_no`` that selects its cell."""
        return self._members.add_to(df, ["cell_no"], "setting_no")

    def spread_by(self, key: str, df: DataFrame) -> DataFrame:
        """Like ``spread``, for input with one row per ``key`` and cell that will be grouped by ``key`` and setting.

        Rows are repartitioned by ``key`` before the fan-out, so the grouping needs no further
        shuffle. Skew is bounded because even a hot key has at most one row per cell.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Set the partition count explicitly because AQE would size partitions on the data before the fan-out.
        return self.spread(df.repartition(n_partitions, key))

    def count_distinct(self, key: str, output_col: str) -> DataFrame:
        """Return the exact distinct count of ``key`` per ``setting_no``."""
        key_settings_df = self.spread_by(
            key, self.lines.select(key, "cell_no").distinct()
        )
        return (
            key_settings_df.select(key, "setting_no")
            .distinct()
            .groupBy("setting_no")
            .agg(F.count(key).alias(output_col))
        )


def view_settings(views_df: DataFrame) -> DataFrame:
    """Return the ``view_id`` and ``FILTER_SETTING_COLUMNS`` of saved views, treating null or empty filters as "all"."""
    mask = sum(
        F.when(F.col(name) != "", 0).otherwise(bit) for name, bit in FILTER_BITS.items()
    )
    filter_cols = [null_if_empty(F.col(name)).alias(name) for name in FILTER_BITS]
    return views_df.select("view_id", mask.alias("all_mask"), *filter_cols)
