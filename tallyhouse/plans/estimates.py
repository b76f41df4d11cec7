"""Plans for approximate aggregation and sampling, for when exact results or full tables are not needed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.operators import sampling, sketches
from tallyhouse.schema import ENTITY_KEYS, MEASURES
from tallyhouse.sources.datasets import read_history
from tallyhouse.sources.tables import CUSTOMER_SKETCHES
from tallyhouse.sources.warehouse import FolderWarehouse
from tallyhouse.workspace import create_scratch_folder


def approx_distinct_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, product and order counts for every filter combination."""
    return sketches.estimate_distinct_cube(read_history(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per region and month, and estimate active customers from the sketches alone."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.replace(
        CUSTOMER_SKETCHES,
        sketches.build_monthly_customer_sketches(read_history(spark, data_dir)),
    )
    return sketches.estimate_active_customers(warehouse.read(CUSTOMER_SKETCHES))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of sales, quantity, discount and profit per category."""
    return sketches.estimate_quantiles(
        read_history(spark, data_dir), "category", MEASURES, (5, 25, 50, 75, 95)
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear in at least 0.5% of rows, without counting every ID."""
    return sketches.find_heavy_hitters(read_history(spark, data_dir), ENTITY_KEYS)


def resample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample customer and product IDs weighted by frequency, generating new IDs for 5% of the draws."""
    return sampling.resample_keys(
        read_history(spark, data_dir), {"customer_id": "CUST-", "product_id": "PROD-"}
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of 500 complete rows per category for plotting."""
    complete_df = PROFIT_REGRESSION.complete_cases(read_history(spark, data_dir))
    plot_df = complete_df.select(
        "category", "row_id", "order_id", "product_id", "order_date", *MEASURES
    )
    return sampling.stratified_sample(plot_df, "category", 500).withColumnRenamed(
        "n_group", "n_category"
    )
