"""Data-quality reports on validated records. Each is computed from the data in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.display import (
    format_dollars,
    format_number,
    format_percent,
    format_count_percent,
)
from tallyhouse.functions.measures import mean, percent
from tallyhouse.operators.cleaning import cleaning_expressions
from tallyhouse.operators.quantiles import group_percentiles
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.validation import (
    IS_REJECTED_COL,
    REJECTION_REASONS_COL,
    Rule,
    default_load_rules,
    require_not_null,
)
from tallyhouse.schema import TOTAL_TYPE, TYPED_FIELDS
from tallyhouse.workspace import materialize


def record_counts() -> list[Column]:
    """Return aggregate expressions for ``n_input``, ``n_accepted`` and ``n_rejected``."""
    return [
        F.count("*").alias("n_input"),
        F.count_if(~F.col(IS_REJECTED_COL)).alias("n_accepted"),
        F.count_if(IS_REJECTED_COL).alias("n_rejected"),
    ]


def quality_summary(validated_df: DataFrame) -> DataFrame:
    """Return one row with overall counts and rates, plus ID, date and amount statistics for accepted records."""
    metric_cols = ("customer_id", "product_id", "order_date", "sales", "profit")
    masked_df = validated_df.withColumns(
        {name: F.when(~F.col(IS_REJECTED_COL), F.col(name)) for name in metric_cols}
    )
    return masked_df.agg(
        *record_counts(),
        percent(F.count_if(~F.col(IS_REJECTED_COL)), F.count("*")).alias(
            "accepted_pct"
        ),
        percent(F.count_if(IS_REJECTED_COL), F.count("*")).alias("rejected_pct"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        *(
            F.count_if(~F.col(IS_REJECTED_COL) & F.isnull(name)).alias(f"n_null_{name}")
            for name in ("sales", "profit")
        ),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        mean("sales").alias("mean_sales"),
    )


def format_quality_summary(summary_df: DataFrame) -> DataFrame:
    """Unpivot the ``quality_summary`` row into human-readable ``item`` and ``figure`` pairs."""

    def format_count_with_rate(name: str) -> Column:
        rate = format_percent(F.col(name).cast(TOTAL_TYPE), F.col("n_input"), places=2)
        return F.format_string("%s (%s)", format_number(F.col(name)), rate)

    metrics = {
        "Records read": format_number(F.col("n_input")),
        "Accepted": format_count_with_rate("n_accepted"),
        "Rejected": format_count_with_rate("n_rejected"),
        "Customers": format_number(F.col("n_customers")),
        "Products": format_number(F.col("n_products")),
        "Order dates": F.concat("min_order_date", F.lit(" to "), "max_order_date"),
        "Lowest sales": format_dollars(F.col("min_sales"), places=2),
        "Highest sales": format_dollars(F.col("max_sales"), places=2),
        "Mean sales": format_dollars(F.col("mean_sales"), places=2),
    }
    return summary_df.unpivot(
        [], [metric.alias(item) for item, metric in metrics.items()], "item", "figure"
    )


def reason_counts(validated_df: DataFrame) -> DataFrame:
    """Count rows per combination of rejection reasons. An empty string denotes accepted rows."""
    return validated_df.groupBy(REJECTION_REASONS_COL).agg(F.count("*").alias("n_rows"))


def rejection_breakdown(validated_df: DataFrame) -> DataFrame:
    """Count rejected records per combination of reasons, ranked by descending frequency.

    Reasons include the invalid value, so a misaligned column can make their cardinality unbounded.
    """
    return with_row_number(
        reason_counts(validated_df.filter(IS_REJECTED_COL)),
        [F.desc("n_rows"), REJECTION_REASONS_COL],
    ).orderBy("place")


def format_findings(validated_df: DataFrame) -> DataFrame:
    """Format a ``line_text`` per rejection reason, missing amount and segment, keyed by ``section`` and ``item``."""
    amount_cols = {"Sales": "sales", "Profit": "profit"}
    grouped = validated_df.groupBy(
        REJECTION_REASONS_COL,
        F.when(~F.col(IS_REJECTED_COL), F.col("segment")).alias("segment"),
    )
    null_counts = [
        F.count_if(F.isnull(name)).alias(name) for name in amount_cols.values()
    ]
    counts_df = materialize(
        grouped.agg(F.count("*").alias("n_rows"), *null_counts), "findings"
    )
    accepted_df = counts_df.filter(F.col(REJECTION_REASONS_COL) == "")

    def build_line(section: str, item: Column, line_no: Column, text: Column) -> Column:
        fields = {
            "section": F.lit(section),
            "item": item,
            "line_no": line_no.cast("bigint"),
        }
        fields["line_text"] = F.concat(
            F.coalesce(item, F.lit("None")), F.lit(": "), text
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    ranked_df = with_row_number(
        counts_df.filter(F.col(REJECTION_REASONS_COL) != ""),
        [F.desc("n_rows"), REJECTION_REASONS_COL],
    )
    rejection_line = build_line(
        "rejections",
        F.col(REJECTION_REASONS_COL),
        F.col("place"),
        F.concat("n_rows", F.lit(" records")),
    )
    warning_lines = [
        build_line(
            "warnings",
            F.lit(item),
            F.lit(line_no),
            F.concat(F.zeroifnull(F.sum(name)), F.lit(" nulls (allowed)")),
        )
        for line_no, (item, name) in enumerate(amount_cols.items(), 1)
    ]
    # At most four segments remain after validation, so an unpartitioned window is safe.
    segment_pct = format_count_percent(
        F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy())
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "segment"))
    segment_line = build_line(
        "segments",
        F.col("segment"),
        rank,
        F.format_string("%s (%s)", format_number(F.col("n_rows")), segment_pct),
    )
    report_df = ranked_df.select(rejection_line).union(
        accepted_df.select(F.explode(F.array(*warning_lines)))
    )
    return (
        report_df.union(accepted_df.select(segment_line)).toDF("line").select("line.*")
    )


def with_pct(counts_df: DataFrame) -> DataFrame:
    """Add ``pct``, each row's ``n_rows`` as a percentage of the total."""
    return counts_df.withColumn(
        "pct", 100.0 * F.col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    )


def segment_distribution(accepted_df: DataFrame) -> DataFrame:
    """Return the row count and percentage per segment. Validation leaves at most four groups, including null."""
    counts_df = accepted_df.groupBy("segment").agg(F.count("*").alias("n_rows"))
    return counts_df.withColumn(
        "pct", percent("n_rows", F.sum("n_rows").over(Window.partitionBy()))
    )


def check_report(
    validated_df: DataFrame,
    critical_rules: Sequence[Rule],
    warning_rules: Sequence[Rule],
) -> DataFrame:
    """Report the status of the row-count check and each rule, for both input and accepted rows."""
    rule_severities = [(rule, "FAIL") for rule in critical_rules] + [
        (rule, "WARN") for rule in warning_rules
    ]
    failures_df = validated_df.select(
        IS_REJECTED_COL, *(rule.fails.alias(rule.name) for rule, _ in rule_severities)
    )
    results = []
    for stage, in_stage in (
        ("input", F.lit(True)),
        ("accepted", ~F.col(IS_REJECTED_COL)),
    ):
        n_rows = F.count_if(in_stage)
        checks = [("row_count", (n_rows == 0).cast("bigint"), "FAIL")]
        checks += [
            (rule.name, F.count_if(in_stage & F.col(rule.name)), severity)
            for rule, severity in rule_severities
        ]
        results += [
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("check_name"),
                n_rows.alias("n_rows"),
                n_failed.alias("n_failed"),
                F.when(n_failed == 0, "PASS").otherwise(severity).alias("status"),
            )
            for name, n_failed, severity in checks
        ]
    return failures_df.agg(F.array(*results).alias("lines")).select(F.inline("lines"))


def load_checks(validated_df: DataFrame) -> DataFrame:
    """Run the load checks. ID and segment rules are critical; missing amounts are only warnings."""
    critical_rules = [
        rule for rule in default_load_rules() if rule.name != "order_date_not_null"
    ]
    return check_report(
        validated_df,
        critical_rules,
        [require_not_null("sales"), require_not_null("profit")],
    )


def preview_records(validated_df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` accepted and the first ``n`` rejected records."""
    splits = (
        validated_df.filter(F.col(IS_REJECTED_COL) == is_rejected)
        for is_rejected in (False, True)
    )
    accepted_df, rejected_df = (
        df.orderBy(F.asc_nulls_last(order_by)).limit(n) for df in splits
    )
    return accepted_df.union(rejected_df)


def daily_quality(validated_df: DataFrame) -> DataFrame:
    """Count rejections per landing day and load rule, with the cumulative rate a full reload would have reported."""
    count_col_by_rule = {
        "order_id_not_null": "n_no_order_id",
        "customer_id_not_null": "n_no_customer_id",
        "order_date_not_null": "n_no_order_date",
        "product_id_not_null": "n_no_product_id",
        "segment_valid": "n_bad_segment",
    }
    daily_df = validated_df.groupBy(
        F.col("landed_at").cast("date").alias("landed_day")
    ).agg(
        *record_counts(),
        *(
            F.count_if(rule.fails).alias(count_col_by_rule[rule.name])
            for rule in default_load_rules()
        ),
    )
    # There is only one row per calendar day, so an unpartitioned window is safe.
    running_window = Window.orderBy("landed_day")
    return daily_df.drop("n_accepted").withColumns(
        {
            "rejected_pct": percent("n_rejected", "n_input"),
            "running_rejected_pct": percent(
                F.sum("n_rejected").over(running_window),
                F.sum("n_input").over(running_window),
            ),
        }
    )


def parse_outcome_counts(raw_df: DataFrame) -> DataFrame:
    """Count empty, unparseable, parsed and probably misparsed values for each typed column."""
    cleaning_exprs = cleaning_expressions()
    raw_and_parsed_df = raw_df.select(
        *TYPED_FIELDS,
        *(cleaning_exprs[name].alias(f"{name}_value") for name in TYPED_FIELDS),
    )
    below_one_percent = (F.col("discount_value") > 0) & (
        F.col("discount_value") * 100 < 1
    )
    suspect_conditions = {
        "profit": F.col("profit").contains("(") & (F.col("profit_value") > 0),
        "discount": ~F.col("discount").contains("%") & below_one_percent,
    }

    def count_outcomes(name: str) -> Column:
        n_non_empty = F.count_if(F.col(name) != "")
        n_parsed = F.count(f"{name}_value")
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - n_non_empty).alias("n_empty"),
            (n_non_empty - n_parsed).alias("n_unreadable"),
            n_parsed.alias("n_read"),
            F.count_if(suspect_conditions.get(name, F.lit(False))).alias("n_suspect"),
        )

    return raw_and_parsed_df.agg(
        F.array(*map(count_outcomes, TYPED_FIELDS)).alias("tallies")
    ).select(F.inline("tallies"))


def feed_lateness(feed_df: DataFrame, late_after_seconds: int = 120) -> DataFrame:
    """Return exact lag percentiles in seconds and the count of rows that missed a refresh, per arrival hour."""
    micros_per_second = 1_000_000
    lag = (F.col("arrived_at") - F.col("sent_at")).cast(
        "decimal(18,6)"
    ) * micros_per_second
    lags_df = feed_df.select(
        F.window("arrived_at", "1 hour").start.alias("arrival_hour"),
        lag.cast("bigint").alias("lag"),
    )
    hourly_df = lags_df.groupBy("arrival_hour").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("lag")).alias("n_unstamped"),
        F.count_if(F.col("lag") > late_after_seconds * micros_per_second).alias(
            "n_late"
        ),
        F.max("lag").alias("max_lag"),
    )
    percentiles_df = group_percentiles(
        lags_df, "arrival_hour", "lag", {"median_lag": 0.5, "p95_lag": 0.95}
    )
    lag_seconds_cols = [
        (F.col(name) / micros_per_second).alias(name)
        for name in ("median_lag", "p95_lag", "max_lag")
    ]
    return hourly_df.join(percentiles_df, "arrival_hour", "left").select(
        "arrival_hour", "n_rows", "n_unstamped", "n_late", *lag_seconds_cols
    )
