"""Streaming source for the live feed, delivered as Parquet files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schema import TYPES
from tallyhouse.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, require_input

_DELIVERY_METADATA_TYPES = {
    "feed_seq": "bigint",
    "sent_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
}
_RAW_FIELD_TYPES = TYPES | {"order_date": "string", "ship_date": "string"}

FEED_SCHEMA = ", ".join(
    f"{name} {sql_type}"
    for name, sql_type in (_DELIVERY_METADATA_TYPES | _RAW_FIELD_TYPES).items()
)


def stream_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str = FEED_SCHEMA,
    **options: object,
) -> DataFrame:
    """Read the feed as a stream. ``options`` such as ``maxBytesPerTrigger`` are passed to Spark's file source."""
    require_input(spark, input_dir)
    return (
        spark.readStream.schema(schema)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS, **options)
        .parquet(input_dir)
    )
