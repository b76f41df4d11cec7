"""Null-safe joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.session import get_parallelism
from tallyhouse.workspace import materialize

BROADCAST_BYTES = 64 * 2**20

# Fraction of rows at which a key counts as hot. This also caps the number of hot keys at 1,000.
_HOT_SHARE = 0.001
_MAX_SALTS = 1024

# Blocked Bloom filter: a key sets one bit in each 64-bit word of its block. The false positive rate is about 1 in 70.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 24
_MAX_BLOCKS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _total_bytes(rows: DataFrame) -> Column:
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))), F.lit(0)
    ).alias("n_bytes")


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Triggers a Spark job to measure its size."""
    return rows.agg(_total_bytes(rows)).first().n_bytes <= max_bytes


class MaterializedLookup:
    """A temporary lookup table whose size is recorded on write, so repeated joins need not measure it again."""

    def __init__(self, rows: DataFrame, label: str) -> None:
        observation = Observation()
        self.rows = materialize(rows.observe(observation, _total_bytes(rows)), label)
        self._is_small = observation.get["n_bytes"] <= BROADCAST_BYTES

    def add_to(self, rows: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
        """Inner join this table's ``columns`` onto ``rows``, using the same strategy as ``join_lookup``."""
        lookup = self.rows.select(*keys, *columns)
        return (
            join_null_safe(rows, F.broadcast(lookup), keys)
            if self._is_small
            else join_salted(rows, lookup, keys)
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending a hot key of ``rows`` to a single task.

    The lookup's size is measured first, so it should be materialized or cheap to compute. Up to
    ``max_bytes`` it is broadcast and ``rows`` is not shuffled. Larger lookups fall back to ``join_salted``.
    """
    if fits_broadcast(lookup, max_bytes):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    return join_salted(rows, lookup, keys, how)


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup`` when few ``rows`` match, avoiding a shuffle for nearly all unmatched rows.

    If the lookup is too large to broadcast, a Bloom filter is broadcast to prefilter ``rows`` before the exact join.
    The filter is sized for at most 25 million keys; beyond that, more rows are shuffled but the result is the same.
    """
    n_keys, n_bytes = lookup.agg(F.count("*"), _total_bytes(lookup)).first()
    if n_bytes <= BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    blocks, conditions = _bloom_filter(
        lookup,
        _hash_join_keys(rows, keys),
        min(n_keys // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS),
    )
    joined = join_salted(
        rows.join(F.broadcast(blocks), conditions, "left_semi"), lookup, keys, how
    )
    if how == "inner" or how.endswith("semi"):
        return joined
    return joined.unionByName(
        rows.join(F.broadcast(blocks), conditions, "left_anti"),
        allowMissingColumns=True,
    )


def _bloom_filter(
    lookup: DataFrame, fingerprint: Column, n_blocks: int
) -> tuple[DataFrame, list[Column]]:
    """Build a Bloom filter of the lookup's key hashes. Return its blocks and join conditions that test membership."""
    bit_positions = {
        f"_word_{i}": F.shiftright(fingerprint, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    }
    block = F.pmod(F.shiftright(fingerprint, 6 * _WORDS_PER_BLOCK), F.lit(n_blocks))
    one = F.lit(1).cast("long")
    words = [
        F.bit_or(F.call_function("shiftleft", one, pos)).alias(word)
        for word, pos in bit_positions.items()
    ]
    conditions = [
        block == F.col("_block"),
        *(F.getbit(word, pos) == 1 for word, pos in bit_positions.items()),
    ]
    return lookup.groupBy(block.alias("_block")).agg(*words), conditions


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Perform a salted inner, left, semi or anti shuffle join, collecting only the hot keys to the driver.

    An extra scan of ``rows`` finds the hot keys. Their rows are salted across many tasks, and only their
    lookup rows are replicated for each salt. ``strategy`` is the Spark join hint: ``merge`` or ``shuffle_hash``.
    """
    fingerprint = _hash_join_keys(rows, keys)
    n_salts = F.when(
        _is_hot_key(rows, keys), min(get_parallelism(rows.sparkSession), _MAX_SALTS)
    ).otherwise(1)
    salted = rows.withColumn("_key", fingerprint).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), n_salts)
    )
    replicated = lookup.withColumn("_key", fingerprint).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(
        salted.drop("_key"),
        replicated.drop("_key").hint(strategy),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with potentially hot keys and the rest, where no key exceeds 0.1% of all rows."""
    hashed = rows.withColumn("_key", _hash_join_keys(rows, keys))
    is_hot = _is_hot_key(rows, keys)
    return hashed.filter(is_hot).drop("_key"), hashed.filter(~is_hot).drop("_key")


def _hash_join_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting them to their types in ``rows``, so both sides of a join hash identically."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Scan ``rows`` for frequent key hashes and return a predicate that tests whether ``_key`` is one of them."""
    hot_keys = (
        rows.select(_hash_join_keys(rows, keys).alias("key"))
        .freqItems(["key"], _HOT_SHARE)
        .first()[0]
    )
    # Building the IN list as a SQL string takes one JVM call instead of one per key.
    return (
        F.expr(f"_key IN ({', '.join(f'{key}L' for key in hot_keys)})")
        if hot_keys
        else F.lit(False)
    )
