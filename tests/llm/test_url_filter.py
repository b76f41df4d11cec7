"""Test URL canonicalization and filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    UrlRule,
    canonical_url,
    judge_urls,
)
from tests.builders import column
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import with_conflicting_columns


def urls(spark, *values):
    return spark.createDataFrame(pa.table({"url": pa.array(values, pa.string())}))


def numbered_urls(ids_df):
    return ids_df.select(
        "id", F.format_string("https://site%d.test/page", "id").alias("url")
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://a.test/x?p=1&q=2",
        "HTTPS://user@WWW.A.Test.:443/x/?q=2&utm_source=feed&&p=1#top",
        "ftp://a.test:80/x?gclid=7&p=1&q=2",
    ]
    assert set(column(urls(spark, *equivalent_urls), canonical_url(F.col("url")))) == {
        "a.test/x?p=1&q=2"
    }
    edge_cases_df = urls(
        spark,
        "http://a.test:8080/X?utm_x=1",
        "http://www2.a.test#?p",
        "a.test/x",
        "file:///x",
        None,
    )
    assert column(edge_cases_df, canonical_url(F.col("url"))) == [
        "a.test:8080/X",
        "www2.a.test",
        None,
        None,
        None,
    ]


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "a.org", "/es/"),
        UrlRule(ALLOW, "b.net", "/x"),
        UrlRule(BLOCK, "net", "/xyz"),
    ]
    blocklist = Blocklist.build(
        urls(
            spark,
            "http://a.org/",
            "http://bad.net/1",
            "https://www.bad.net/1/",
            None,
            "junk",
        )
    )
    expected = [
        ("http://a.org/", "a.org", "/", "org/", ALLOW),
        ("http://a.org", "a.org", "", None, BLOCK),
        ("http://M.A.org/es/1?x#y", "m.a.org", "/es/1", "a.org/es/", BLOCK),
        ("http://aa.org/es/1", "aa.org", "/es/1", "org/", ALLOW),
        ("http://a.org/ES/", "a.org", "/ES/", "org/", ALLOW),
        ("http://É.org:80/", "É.org:80", "/", None, ALLOW),
        ("http://b.net/xyz", "b.net", "/xyz", "net/xyz", BLOCK),
        *[("https://bad.net/1#top", "bad.net", "/1", None, BLOCK)] * 2,
        ("x://bad.net?to=http://a.org/", "bad.net", "", None, ALLOW),
        (
            f"http://c.test/{'long' * 50_000}\n",
            "c.test",
            f"/{'long' * 50_000}\n",
            None,
            ALLOW,
        ),
        *((url, "", "", None, ALLOW) for url in (None, "", "junk", "://")),
    ]
    verdicts_df = judge_urls(
        with_conflicting_columns(urls(spark, *(row[0] for row in expected))),
        blocklist,
        rules,
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert set(column(verdicts_df, "block")) == {"mine"}


@pytest.mark.parametrize(
    ("max_blocks", "passing"), [(2**20, range(2000, 2100)), (1, range(19_000, 20_001))]
)
def test_join_removes_bloom_filter_false_positives(spark, max_blocks, passing):
    blocklist = Blocklist.build(
        numbered_urls(spark.range(0, 20_000, 10)), max_blocks=max_blocks
    )
    pages_df = numbered_urls(spark.range(20_000))
    screened_df = blocklist.screen(
        pages_df.withColumn("canonical", canonical_url(F.col("url")))
    )
    assert screened_df.filter("maybe_listed").count() in passing
    verdicts_df = judge_urls(pages_df, blocklist)
    assert (
        "ShuffledHashJoin" in physical_plan(verdicts_df)
        and verdicts_df.count() == 20_000
    )
    assert sorted(column(verdicts_df.filter(F.col("verdict") == BLOCK), "id")) == list(
        range(0, 20_000, 10)
    )


def test_empty_blocklist_and_empty_input(spark):
    empty_blocklist = Blocklist.build(urls(spark))
    assert column(
        judge_urls(urls(spark, "http://a.test/"), empty_blocklist), "verdict"
    ) == [ALLOW]
    assert judge_urls(urls(spark), empty_blocklist).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org")
