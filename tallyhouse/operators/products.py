"""Product tables. The dashboard identifies products by name, while the warehouse load uses their IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.display import format_dollars, format_percent, profit_label
from tallyhouse.functions.measures import (
    first_sorted_struct,
    line_totals,
    margin_pct,
    merged_line_totals,
    total,
    totals,
)
from tallyhouse.functions.text import null_if_empty
from tallyhouse.operators.cells import (
    FILTER_SETTING_COLUMNS,
    FilterSelections,
    view_settings,
)
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.joins import join_lookup, join_null_safe
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.workspace import materialize


def _sales_rank_order() -> list[Column]:
    """Return sort keys for descending sales, breaking ties by lowest ``row_id`` and then product name."""
    # Wide decimals are slow to compare. Casting to double preserves order and resolves nearly every comparison.
    by_sales = [F.col("sales").cast("double").desc(), F.desc("sales")]
    return [*by_sales, F.asc_nulls_last("row_id"), F.asc_nulls_last("product_name")]


def _product_partial_totals(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mergeable partial aggregates per product and ``by`` group, including the lowest ``row_id``."""
    predicted = (
        F.col("predicted_profit")
        if "predicted_profit" in lines.columns
        else F.lit(None).cast("double")
    )
    return lines.groupBy("product_name", *by).agg(
        *line_totals(),
        F.min("row_id").alias("row_id"),
        F.sum(predicted).alias("predicted"),
        F.count(predicted).alias("n_predicted"),
    )


def _merged_partial_totals() -> list[Column]:
    predictions = [F.sum(name).alias(name) for name in ("predicted", "n_predicted")]
    return [*merged_line_totals(), F.min("row_id").alias("row_id"), *predictions]


def _summarize_partial_totals(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    # Selecting a string value requires a sort-based aggregate, so it runs on pre-aggregated rows.
    first_category = first_sorted_struct("row_id", "category").category.alias(
        "category"
    )
    products = partials.groupBy(*by, "product_name").agg(
        first_category, *_merged_partial_totals()
    )
    mean_prediction = F.try_divide("predicted", "n_predicted").alias(
        "mean_predicted_profit"
    )
    return products.select("*", margin_pct(), mean_prediction).drop(
        "predicted", "n_predicted"
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """Return totals and margin per product name, with the category and ``row_id`` of its first occurrence.

    ``mean_predicted_profit`` is null unless the lines have a ``predicted_profit``.
    """
    return _summarize_partial_totals(_product_partial_totals(lines, ["category"]))


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``product_summary`` of the top ``k`` products by sales, with their rank in ``place``."""
    return top_k_per_group(product_summary(lines), _sales_rank_order(), k)


def top_products_per_view(lines: DataFrame, views: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``top_products`` for each saved view."""
    selections = FilterSelections(lines, views)
    partials = selections.spread_by(
        "product_name",
        _product_partial_totals(selections.lines, ["cell_no", "category"]),
    )
    per_setting = partials.groupBy("product_name", "setting_no", "category").agg(
        *_merged_partial_totals()
    )
    top_k = top_k_per_group(
        _summarize_partial_totals(per_setting, ["setting_no"]),
        _sales_rank_order(),
        k,
        by=["setting_no"],
    )
    settings = join_null_safe(
        view_settings(views), selections.totals, FILTER_SETTING_COLUMNS
    ).select("view_id", "setting_no")
    return settings.join(top_k, "setting_no").drop("setting_no")


def top_products_cube(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by sales for every filter combination that matches a line."""
    selections = FilterSelections(lines)
    partials = selections.spread_by(
        "product_name", _product_partial_totals(selections.lines, ["cell_no"])
    )
    per_setting = partials.groupBy("product_name", "setting_no").agg(
        *_merged_partial_totals()
    )
    top_k = top_k_per_group(per_setting, _sales_rank_order(), k, by=["setting_no"])
    settings = selections.totals.select(*FILTER_SETTING_COLUMNS, "setting_no")
    return settings.join(top_k, "setting_no").select(
        *FILTER_SETTING_COLUMNS, "place", "product_name", "sales", "profit"
    )


def _format_totals() -> dict[str, Column]:
    sales, profit = F.col("sales"), F.col("profit")
    return {
        "sales_text": format_dollars(sales),
        "profit_text": format_dollars(profit),
        "margin_text": format_percent(profit, sales),
        "profit_label": profit_label(profit),
    }


def format_products(products: DataFrame) -> DataFrame:
    """Format product totals for the dashboard table."""
    return products.select(
        "product_name",
        *(column.alias(name) for name, column in _format_totals().items()),
    )


def format_top_products(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the output of ``top_products`` for the dashboard, including rank, category and predicted profit."""
    display_columns = (
        "place",
        "product_name",
        "category",
        "sales_text",
        "profit_text",
        "profit_label",
        "margin_text",
    )
    predicted = format_dollars(F.col("mean_predicted_profit")).alias(
        "predicted_profit_text"
    )
    return products.withColumns(_format_totals()).select(
        *by, *display_columns, predicted
    )


def product_families(lines: DataFrame) -> DataFrame:
    """Group product IDs into connected components, linking IDs that were sold under the same name.

    Each name is represented by its minimum ID (``anchor``). Only IDs with multiple anchors add edges,
    so the graph stays small regardless of how many IDs share a name.
    """
    id_names = lines.groupBy(
        "product_id", null_if_empty(F.col("product_name")).alias("name")
    ).agg(*totals("sales"))
    id_names = materialize(id_names, "aliases")
    names = id_names.groupBy("name").agg(
        F.min("product_id").alias("anchor"), F.count("name").alias("n_ids")
    )
    shared_names = materialize(
        names.filter(F.col("n_ids") > 1).drop("n_ids"), "shared-names"
    )
    aliases = join_lookup(id_names, shared_names, ["name"], "left").withColumn(
        "anchor", F.coalesce("anchor", "product_id")
    )

    # Count each name only on its anchor ID to avoid double counting.
    n_names = F.count_if(
        F.isnotnull("name") & (F.col("anchor") == F.col("product_id"))
    ).alias("n_names")
    products = aliases.groupBy("product_id").agg(
        F.min("anchor").alias("node"), n_names, *totals("sales")
    )
    products = materialize(products, "product-ids")
    edges = join_lookup(
        aliases, products.select("product_id", "node"), ["product_id"]
    ).select("anchor", "node")
    roots = component_roots(edges)

    members = join_lookup(products, roots, ["node"], "left").withColumn(
        "family_id", F.coalesce("root", "node")
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("n_ids"),
        F.sum("n_names").alias("n_names"),
        total("sales").alias("family_sales"),
    )
    return join_lookup(
        members.select("product_id", "family_id"),
        materialize(families, "families"),
        ["family_id"],
    )
