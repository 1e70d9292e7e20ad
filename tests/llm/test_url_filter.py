import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from downfield.llm.bloom_cascade import BloomCascade, CascadeTooLargeError
from downfield.llm.queries import URL_RULES
from downfield.llm.url_filter import URL_RULE_SCHEMA, classify_urls

parametrize_filter_strategies = pytest.mark.parametrize(
    "limit", [{}, {"max_filter_bytes": 0}]
)


def collect_verdicts(table, urls, rules, **options) -> list[tuple]:
    pages = table("page_id bigint, url string", *enumerate(urls))
    rows = (
        classify_urls(pages, table(URL_RULE_SCHEMA, *rules), **options)
        .orderBy("page_id")
        .collect()
    )
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


@pytest.mark.usefixtures("in_many_tasks")
def test_multilevel_cascade_is_exact_within_universe(spark):
    universe = spark.range(12_000).select(
        (col("id") % 6000).cast("string").alias("key")
    )
    listed_keys = spark.range(0, 9000, 7).select(col("id").cast("string"))

    cascade = BloomCascade.build(listed_keys, universe, first_error_rate=0.3)
    matched_keys = universe.distinct().select(
        explode(cascade.listed(array("key", lit(None))))
    )

    assert sorted(int(key) for (key,) in matched_keys.collect()) == list(
        range(0, 6000, 7)
    )
    assert cascade.depth >= 4
    assert cascade.size_bytes < 2 * listed_keys.count()


def test_cascade_raises_when_too_large_to_broadcast(spark):
    keys = spark.range(1000).select(col("id").cast("string"))

    with pytest.raises(CascadeTooLargeError, match="1000 keys"):
        BloomCascade.build(keys, keys, max_bytes=100)


@parametrize_filter_strategies
def test_default_rules_classify_edge_case_urls(table, limit):
    cases = {
        "https://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/\n://x": ("net", "/fr/\n://x", "net/fr/", "block"),
        "http://.net/es/": (".net", "/es/", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://\xc4.net/es": ("\xc4.net", "/es", None, "allow"),
        f"a://{'b.' * 50_000}net/es/": (
            "b." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    assert (
        collect_verdicts(table, [*cases, *cases], URL_RULES, **limit)
        == [*cases.values()] * 2
    )


@parametrize_filter_strategies
def test_handles_tied_and_malformed_rules(table, limit):
    rules = [("allow", "a.org", "/"), ("block", "A.org", "/"), ("block", "b.org", None)]
    rules += [
        (None, "c.org", "/"),
        ("allow", None, "/"),
        ("allow", "c.or", "g/"),
        rules[0],
    ]
    urls = ["x://a.org/", "x://b.org", "x://c.org/"]

    result = collect_verdicts(table, urls, rules, default="block", **limit)

    assert [row[2:] for row in result] == [
        ("a.org/", "block"),
        ("b.org", "block"),
        (None, "block"),
    ]


def test_empty_rules_allow_and_unknown_verdict_raises(table):
    assert collect_verdicts(table, ["x://a.org/"], []) == [
        ("a.org", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="not deny"):
        collect_verdicts(table, ["x://a.org/"], [("deny", "org", "/")])


@parametrize_filter_strategies
def test_random_rules_match_brute_force(table, limit):
    rng = random.Random(0)

    def random_host_path(max_depth: int) -> tuple[str, str]:
        labels, letters = (
            rng.choices("abc", k=rng.randint(1, max_depth)) for _ in range(2)
        )
        return ".".join(labels), "/" + "".join(letters)

    rules = [(rng.choice(["allow", "block"]), *random_host_path(3)) for _ in range(60)]
    host_paths = [random_host_path(5) for _ in range(2000)]

    result = collect_verdicts(
        table, (f"https://{host}{path}" for host, path in host_paths), rules, **limit
    )

    for (host, path), actual in itertools.zip_longest(host_paths, result):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        assert actual == (host, path, rule, verdict)


def test_join_fallback_splits_skewed_host_across_partitions(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    host_id = when(col("id") % 10 == 0, col("id")).otherwise(1)
    pages = spark.range(0, 40_000, 1, 8).withColumn(
        "url", format_string("x://%d.net/es/", host_id)
    )
    rules = table(URL_RULE_SCHEMA, *URL_RULES)

    joined = classify_urls(pages, rules, max_filter_bytes=0)
    rows = joined.select("*", spark_partition_id()).collect()

    assert sorted(row[:-1] for row in rows) == sorted(
        classify_urls(pages, rules).collect()
    )
    assert max(Counter(row[-1] for row in rows).values()) < 10_000


def test_plan_has_no_join_or_shuffle_and_prunes_html(spark, table, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")

    verdicts = classify_urls(pages, table(URL_RULE_SCHEMA, *URL_RULES)).select(
        "page_id", "verdict"
    )

    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|html", plan)
