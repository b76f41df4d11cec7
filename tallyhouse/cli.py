"""The ``tallyhouse`` CLI, with one subcommand per job. Exits with a non-zero status if a step fails."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.jobs.load import load_branch_lines, load_sales_file
from tallyhouse.jobs.merge import merge_feed, retry_rejected
from tallyhouse.jobs.monthly import MonthlyTable
from tallyhouse.jobs.publish import publish, read_validated
from tallyhouse.jobs.refresh import refresh
from tallyhouse.jobs.scoring import score_and_publish
from tallyhouse.operators import customers, dashboard, products, quality
from tallyhouse.operators.cleaning import FEED_PARSE_OPTIONS, ParseOptions
from tallyhouse.operators.filters import filter_sales
from tallyhouse.operators.validation import REJECTION_REASONS_COL
from tallyhouse.plans.catalog import PLANS
from tallyhouse.session import build_session
from tallyhouse.sources.feed import stream_feed
from tallyhouse.sources.sales_csv import FEED_FILE, SALES_FILE, stream_csv, text_schema
from tallyhouse.sources.tables import PREDICTIONS, SALES, Warehouse
from tallyhouse.sources.text_lines import read_lines
from tallyhouse.sources.warehouse import open_warehouse, read_table
from tallyhouse.streaming import loading, scoring, totals
from tallyhouse.streaming.job import REFRESH_INTERVAL, HistoryJob

Command = Callable[[SparkSession, argparse.Namespace], None]

FEED_JOBS = {
    "dedupe": loading.FeedDeduplication,
    "latest-lines": loading.LatestLinesUpsert,
    "dashboard-totals": totals.DashboardTotals,
    "sliding-sales": totals.SlidingWindowSales,
    "top-products": totals.DailyTopProducts,
    "stretches": totals.SenderSessions,
    "customers": totals.CustomerTotals,
    "new-keys": totals.NewKeys,
    "alerts": scoring.AnomalyAlerts,
    "predictions": scoring.ProfitPredictions,
    "profit-model": scoring.IncrementalProfitModel,
    "retraining": scoring.Retraining,
}


def _show_preview(title: str, df: DataFrame, args: argparse.Namespace) -> None:
    n_rows = df.count()
    print(f"{title}: {min(args.rows, n_rows):,} of {n_rows:,} rows")
    df.show(args.rows, truncate=args.width)


def _write_reports(
    warehouse: Warehouse, reports: Mapping[str, DataFrame], args: argparse.Namespace
) -> None:
    """Write each full report to a table and print a preview."""
    for name, df in reports.items():
        report_warehouse = (
            open_warehouse(df.sparkSession, args.reports) if args.reports else warehouse
        )
        report_warehouse.replace(f"report_{name}", df)
        sort_cols = [
            column
            for column in ("section", "line_no", "place", "order_month")
            if column in df.columns
        ]
        stored_df = report_warehouse.read(f"report_{name}")
        _show_preview(
            f"Table report_{name}",
            stored_df.orderBy(*sort_cols) if sort_cols else stored_df,
            args,
        )


def _parse_options_from_args(args: argparse.Namespace) -> ParseOptions:
    return (
        FEED_PARSE_OPTIONS
        if args.feed
        else ParseOptions(
            args.parens, args.bare_discount, args.iso_dates, args.loose_segments
        )
    )


def _get_csv_layout(args: argparse.Namespace) -> tuple[StructType | None, bool]:
    """Return the declared CSV schema, if any, and whether the files have a header."""
    if args.feed:
        return FEED_FILE, False
    if args.columns:
        return text_schema(args.columns.split(",")), args.header
    return None if args.header else SALES_FILE, args.header


def _report_quality(warehouse: Warehouse, args: argparse.Namespace) -> None:
    validated = read_validated(warehouse)
    columns = (
        "row_id",
        "order_id",
        "customer_id",
        "product_id",
        "segment",
        "sales",
        "profit",
        REJECTION_REASONS_COL,
    )
    reports = {
        "load_summary": quality.format_quality_summary(
            quality.quality_summary(validated)
        ),
        "load_checks": quality.load_checks(validated),
        "load_findings": quality.format_findings(validated),
        "first_rows": quality.preview_records(validated, "row_id").select(*columns),
    }
    _write_reports(warehouse, reports, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a sales CSV into the accepted and rejected tables, and report on its quality."""
    warehouse, (schema, header) = open_warehouse(
        spark, args.warehouse
    ), _get_csv_layout(args)
    load_sales_file(
        spark,
        args.input,
        warehouse,
        _parse_options_from_args(args),
        schema=schema,
        header=header,
    )
    _report_quality(warehouse, args)


def _load_branches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files of any column layout into the accepted and rejected tables, and audit each file."""
    warehouse = open_warehouse(spark, args.warehouse)
    audit = load_branch_lines(
        read_lines(spark, args.input), warehouse, _parse_options_from_args(args)
    )
    _write_reports(warehouse, {"branch_files": audit}, args)


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move rejected records to the accepted table if they pass with ISO dates and lenient segment matching."""
    print(
        f"{retry_rejected(open_warehouse(spark, args.warehouse)):,} records recovered"
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag anomalies in the accepted table, fit the profit model on the inliers, and publish the predictions."""
    warehouse = open_warehouse(spark, args.warehouse)
    score_and_publish(warehouse.read(SALES), warehouse, args.keep_anomalies)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a sales CSV, load it, and score the accepted rows."""
    warehouse, (schema, header) = open_warehouse(
        spark, args.warehouse
    ), _get_csv_layout(args)
    refresh(
        spark,
        args.input,
        args.archive,
        warehouse,
        _parse_options_from_args(args),
        schema=schema,
        header=header,
    )
    _report_quality(warehouse, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream sales files from a landing directory into the accepted and rejected tables of a folder warehouse."""
    if args.warehouse.startswith("jdbc:"):
        raise SystemExit("A stream needs a folder as its warehouse.")
    schema, header = _get_csv_layout(args)
    job = loading.IncrementalLoad(
        spark, args.warehouse, _parse_options_from_args(args), args.name
    )
    job.run(
        stream_csv(spark, args.input, schema or SALES_FILE, header=header),
        None if args.once else args.every,
    )


def _watch_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the feed files in a landing directory."""
    job_class = FEED_JOBS[args.job]
    if not issubclass(job_class, HistoryJob):
        job = job_class(spark, args.folder)
    elif args.warehouse:
        job = job_class(
            spark, args.folder, open_warehouse(spark, args.warehouse).read(SALES)
        )
    else:
        raise SystemExit(f"{args.job} builds on {SALES} and needs --warehouse.")
    job.run(stream_feed(spark, args.input), None if args.once else args.every)
    _show_preview(f"Kept in {args.folder}", job.result(), args)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new and corrected lines from Parquet feed files into the accepted table."""
    merged = merge_feed(
        open_warehouse(spark, args.warehouse), spark.read.parquet(args.input)
    )
    _show_preview("Merged lines", merged.groupBy("outcome").count(), args)


def _add_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently append a delivery of typed Parquet order lines to a table partitioned by month."""
    table = MonthlyTable(spark, args.folder)
    table.add(args.delivery, read_table(spark, args.input))
    _show_preview(
        f"Totals kept in {args.folder}", table.totals().orderBy("order_month"), args
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a warehouse table with a Parquet table, and verify the row count."""
    publish(
        open_warehouse(spark, args.warehouse), args.table, read_table(spark, args.input)
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the dashboard metrics for the given filters."""
    warehouse = open_warehouse(spark, args.warehouse)
    lines = warehouse.read(args.table)
    filtered = filter_sales(lines, args.category, args.region, args.segment, args.month)
    reports = {
        "key_figures": dashboard.format_kpis(dashboard.kpis(filtered)),
        "sales_by_category": dashboard.sales_by_category(filtered),
        "sales_by_month": dashboard.monthly_sales(filtered),
        "margin_by_region": dashboard.margin_by_region(filtered),
        "lines_by_segment": dashboard.segment_counts(filtered),
        "top_products": products.format_top_products(products.top_products(filtered)),
        "top_customers_unfiltered": customers.rank_customers_by_revenue(
            customers.customer_summary(lines)
        ),
    }
    _write_reports(warehouse, reports, args)


def _health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the total and recent row counts of the accepted table, and fail if it is empty."""
    status = dashboard.freshness(
        open_warehouse(spark, args.warehouse).read(SALES), args.as_of
    ).first()
    print(f"{status.n_rows:,} lines, {status.n_recent:,} of them recent")
    if not status.has_data:
        raise SystemExit(f"{SALES} is empty.")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query plan on a data directory, and preview or write its result."""
    result = PLANS[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_preview("Preview; --output stores the whole result", result, args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Load, check, report on and model order lines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print of each table"
        )
        subparser.add_argument(
            "--width",
            type=int,
            default=0,
            help="characters to print of each cell; 0 for all",
        )
        subparser.set_defaults(action=action)
        return subparser

    source, target, parsing, layout, trigger, reports = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("input", help="a file, folder or glob")
    target.add_argument("warehouse", help="a folder or a jdbc: URL")
    parsing.add_argument(
        "--parens",
        choices=("strip", "negate"),
        default="strip",
        help="for a bracketed profit",
    )
    parsing.add_argument(
        "--bare-discount",
        choices=("percent", "fraction"),
        default="percent",
        help="without %%",
    )
    parsing.add_argument(
        "--iso-dates", action="store_true", help="also accept yyyy-MM-dd"
    )
    parsing.add_argument(
        "--loose-segments",
        action="store_true",
        help="ignore case and padding in segments",
    )
    layout.add_argument(
        "--no-header",
        dest="header",
        action="store_false",
        help="the files start with a record",
    )
    layout.add_argument(
        "--columns", help="the files' columns in order, separated by commas"
    )
    layout.add_argument(
        "--feed",
        action="store_true",
        help="the feed's own headerless layout, dates and discounts",
    )
    reports.add_argument(
        "--reports",
        help="a folder or a jdbc: URL for the report tables, instead of the warehouse",
    )
    trigger.add_argument(
        "--every", default=REFRESH_INTERVAL, help="time between refreshes"
    )
    trigger.add_argument(
        "--once", action="store_true", help="stop when the waiting files are done"
    )

    add_command("load", _load, source, target, parsing, layout, reports)
    add_command(
        "load-branches", _load_branches, source, target, parsing, reports
    ).set_defaults(feed=False)
    add_command("retry", _retry, target)
    add_command("score", _score, target).add_argument(
        "--keep-anomalies", action="store_true", help="publish them too"
    )
    refresh_cmd = add_command(
        "refresh", _refresh, source, target, parsing, layout, reports
    )
    refresh_cmd.add_argument("archive", help="folder for raw copies")
    stream_cmd = add_command(
        "stream", _stream, source, target, parsing, layout, trigger
    )
    stream_cmd.add_argument(
        "--name",
        default="load",
        help="a stream of a new name starts afresh with all landed files",
    )
    watch_cmd = add_command("watch-feed", _watch_feed, source, trigger)
    watch_cmd.add_argument("job", choices=FEED_JOBS)
    watch_cmd.add_argument(
        "folder", help="where the job keeps its tables and checkpoints"
    )
    watch_cmd.add_argument(
        "--warehouse", help="a folder or a jdbc: URL, for jobs that build on past sales"
    )
    add_command("merge-feed", _merge_feed, source, target)
    delivery_cmd = add_command("add-delivery", _add_delivery, source)
    delivery_cmd.add_argument("folder", help="where the table is kept")
    delivery_cmd.add_argument("delivery", help="a name that only this delivery has")
    add_command("publish", _publish, source, target).add_argument(
        "--table", default=SALES
    )
    dashboard_cmd = add_command("dashboard", _dashboard, target, reports)
    dashboard_cmd.add_argument(
        "--table", default=SALES, help=f"{PREDICTIONS} adds the mean predicted profit"
    )
    for name in ("category", "region", "segment", "month"):
        dashboard_cmd.add_argument(f"--{name}")
    add_command("health", _health, target).add_argument(
        "--as-of", type=date.fromisoformat, default=date.today()
    )
    run_cmd = add_command("run", _run_query)
    run_cmd.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of: %(choices)s"
    )
    run_cmd.add_argument("data_dir", help="the folder of Parquet datasets")
    run_cmd.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.action(build_session("tallyhouse"), args)
    return 0
