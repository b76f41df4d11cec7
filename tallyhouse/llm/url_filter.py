"""URL filtering with a small set of manual rules and an arbitrarily large blocklist.

The blocklist is indexed by a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007): a URL sets one
bit in each of the eight words of one 512-bit block. Pages that miss the filter need no shuffle.
Only candidate matches are shuffled, for a hash join with the blocklist that removes false positives.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower, null_if_empty
from tallyhouse.llm.documents import pack_columns, unpack_columns
from tallyhouse.operators.joins import join_salted
from tallyhouse.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"\A(?:utm_[^=]*|gclid|fbclid|msclkid)(?:=|\z)"

_BLOOM_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot or slash, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"\A(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    params = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.concat(F.lit("?"), null_if_empty(F.array_join(F.sort_array(params), "&")))
    path = F.regexp_replace(url_path(url), r"(?<!/)/++\z", "")
    return F.concat(null_if_empty(host), path, F.coalesce(query, F.lit("")))


@dataclass(frozen=True)
class Blocklist:
    """Deduplicated ``canonical`` URLs and the non-empty blocks of their Bloom filter."""

    urls: DataFrame
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, blocked_urls: DataFrame, bits_per_url: float = 16, max_blocks: int = 2**20
    ) -> "Blocklist":
        """Build a blocklist from the ``url`` column, ignoring duplicates, nulls and URLs without a host.

        ``max_blocks`` caps the size of the broadcast filter, at 64 MiB of bits by default. A larger
        blocklist only raises the false positive rate, sending more pages to the exact join.
        """
        urls = blocked_urls.select(
            canonical_url(F.col("url")).alias("canonical")
        ).distinct()
        urls = materialize(urls, "blocklist").dropna()
        n_blocks = min(
            max(
                math.ceil(
                    urls.count() * bits_per_url / (64 * len(_BLOOM_WORD_COLUMNS))
                ),
                1,
            ),
            max_blocks,
        )
        word_aggs = [
            F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()
        ]
        blocks = _with_hash_and_block(urls, n_blocks).groupBy("block").agg(*word_aggs)
        return cls(urls, materialize(blocks, "bloom-filter"), n_blocks)

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_listed``, a Bloom filter test of ``canonical`` with false positives but no false negatives."""
        hashed = _with_hash_and_block(
            pack_columns(df, canonical=F.col("canonical")), self.n_blocks
        )
        joined = hashed.join(F.broadcast(self.blocks), "block", "left")
        all_bits_set = reduce(
            operator.and_,
            (
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in _bloom_bit_masks().items()
            ),
        )
        return unpack_columns(
            joined,
            {
                "maybe_listed": F.coalesce(
                    all_bits_set & F.isnotnull("canonical"), F.lit(False)
                )
            },
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``listed``, which is true if and only if ``canonical`` is on the blocklist."""
        screened = self.screen(pack_columns(df, canonical=F.col("canonical")))
        entries = self.urls.withColumn("listed", F.lit(True))
        candidates = join_salted(
            screened.filter("maybe_listed"),
            entries,
            ["canonical"],
            "left",
            "shuffle_hash",
        )
        bloom_misses = screened.filter(~F.col("maybe_listed"))
        return unpack_columns(
            candidates.unionByName(bloom_misses, allowMissingColumns=True),
            {"listed": F.isnotnull("listed")},
        )


def _with_hash_and_block(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.withColumn("hash", F.xxhash64("canonical")).withColumn(
        "block", F.pmod(F.xxhash64("hash"), n_blocks)
    )


def _bloom_bit_masks() -> dict[str, Column]:
    """Return a single-bit mask for each word in a URL's block, each derived from six bits of its hash."""
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(hash, {6 * index}) & 63))")
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def judge_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each ``url``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    ``rule`` is null and the page is blocked only if it is on the blocklist. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Returns one row per input row, including duplicates.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    checked_pages = blocklist.look_up(
        pack_columns(
            pages, host=url_host(url), path=url_path(url), canonical=canonical_url(url)
        )
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    decision = F.coalesce(
        *(
            F.when(
                rule.fits(host, path), build_decision(rule.name, F.lit(rule.verdict))
            )
            for rule in rules_by_priority
        ),
        build_decision(None, F.when(F.col("listed"), BLOCK).otherwise(ALLOW)),
    )
    output_columns = {
        "host": host,
        "path": path,
        "rule": decision["rule"],
        "verdict": decision["verdict"],
    }
    return unpack_columns(
        checked_pages,
        {
            **output_columns,
            "canonical_url": F.col("canonical"),
            "listed": F.col("listed"),
        },
    )
