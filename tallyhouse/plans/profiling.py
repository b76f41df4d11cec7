"""Plans for profiling warehouse data and checking its consistency."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import duplicates, products, profiling
from tallyhouse.schema import DIMENSIONS, ENTITY_KEYS, MEASURES
from tallyhouse.sources.datasets import read_feed, read_history

# (key, attribute) pairs for which reports show a single attribute value per key.
_SINGLE_VALUED = (
    ("product_name", "category"),
    ("product_id", "product_name"),
    ("customer_id", "customer_name"),
    ("customer_id", "segment"),
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column: null counts, exact distinct counts, ranges and means."""
    return profiling.column_profile(read_history(spark, data_dir), MEASURES)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dimension's distinct values, used to populate the dashboard filters."""
    return profiling.dimension_values(read_history(spark, data_dir), DIMENSIONS)


def key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each customer and product ID across order lines."""
    return profiling.key_frequencies(read_history(spark, data_dir), ENTITY_KEYS)


def repeated_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row IDs and measure how much exact duplicate rows inflate sales."""
    return duplicates.repeated_row_ids(read_history(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers with conflicting category, name or segment values."""
    return profiling.attribute_conflicts(read_history(spark, data_dir), _SINGLE_VALUED)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the warehouse and the feed for each dimension."""
    return profiling.value_drift(
        read_history(spark, data_dir), read_feed(spark, data_dir), DIMENSIONS
    )


def link_product_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs into families (connected components) linked by shared or changed names."""
    return products.product_families(read_history(spark, data_dir))
