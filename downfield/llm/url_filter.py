"""Allow or block pages by URL host and path, avoiding a join to the rules where possible."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
)

from downfield.llm.bloom_cascade import BloomCascade, CascadeTooLargeError
from downfield.llm.tables import private_name, staged
from downfield.llm.words import ascii_lower, null_to_empty
from downfield.operators.joins import semi_join

log = logging.getLogger(__name__)

URL_RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SHAPES_SCHEMA = "array<struct<verdict: string, labels: int, path_chars: int>>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    max_filter_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule` and the resulting `verdict`.

    `rules` follows `URL_RULE_SCHEMA`. A rule matches its host and all subdomains by path prefix.
    The longest match (host plus path) takes precedence, and block rules win ties. If none matches,
    `rule` is null and `verdict` is `default`. A URL that is null or lacks `://` has an empty host
    and path. A rule without a path matches all paths; one without a host or verdict is ignored.

    Each URL is expanded into candidate rule keys. The candidates of all pages form the universe
    of a Bloom filter cascade, which gives exact membership tests without shuffling the pages. If
    the cascade would exceed `max_filter_bytes`, a join-based fallback gives the same verdicts.
    """
    valid_rules = _normalize_rules(rules)
    url_text = null_to_empty(url)
    parsed = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    candidate_keys = _candidate_rule_keys(valid_rules)
    rule_keys = valid_rules.select(_rule_key(col("verdict"), col("host"), col("path")))
    matches_col = private_name("fitting")
    try:
        cascade = BloomCascade.build(
            rule_keys, parsed.select(explode(candidate_keys)), max_filter_bytes
        )
    except CascadeTooLargeError as exc:
        log.warning(
            "The rules are joined to the pages, as they are too many to send: %s", exc
        )
        matched = _add_matched_keys(parsed, matches_col, candidate_keys, rule_keys)
    else:
        matched = parsed.withColumn(matches_col, cascade.listed(candidate_keys))

    def rule_precedence(key: Column) -> Column:
        verdict, rule = (split(key, " ", 2)[i] for i in range(2))
        fields = (rule.alias("rule"), verdict.alias("verdict"))
        return struct(length(rule), verdict == BLOCK, *fields)

    best_match = array_max(transform(matches_col, rule_precedence))
    result_cols = {
        "rule": best_match["rule"],
        "verdict": coalesce(best_match["verdict"], lit(default)),
    }
    return matched.withColumns(result_cols).drop(matches_col)


def _add_matched_keys(
    pages: DataFrame, output_col: str, keys: Column, rule_keys: DataFrame
) -> DataFrame:
    """Add `output_col` with each page's `keys` found in `rule_keys`, or null if none match.

    Key arrays are deduplicated before the lookup. Nothing depends on either join's output
    partitioning, so adaptive query execution can split partitions skewed by a hot rule or host.
    """
    keys_col = private_name("keys")
    keyed_pages = pages.withColumn(keys_col, keys)
    candidates = (
        keyed_pages.select(keys_col).distinct().withColumn("key", explode(keys_col))
    )
    matches = staged(semi_join(candidates, rule_keys.toDF("key"), ["key"]))
    grouped_matches = staged(
        matches.groupBy(keys_col).agg(collect_list("key").alias(output_col))
    )
    return keyed_pages.join(grouped_matches, keys_col, "left").drop(keys_col)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Lowercase the hosts and drop rules that cannot match any URL."""
    return rules.select(
        "verdict",
        ascii_lower("host").alias("host"),
        null_to_empty("path").alias("path"),
    ).where(
        col("verdict").isNotNull()
        & col("host").rlike(r"\A[^/?#]+\z")
        & col("path").rlike(r"\A(/[^?#]*)?\z")
    )


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build candidate keys by truncating `host` and `path` to each distinct rule shape.

    A shape is a verdict, host label count and path length. The number of shapes collected to the
    driver is bounded by rule length, not by the number of rules.
    """
    num_labels = size(split("host", r"\."))
    shapes = rules.select(
        "verdict", num_labels.alias("labels"), length("path").alias("path_chars")
    )
    distinct_shapes = [shape.asDict() for shape in shapes.distinct().collect()]
    if invalid_verdicts := {shape["verdict"] for shape in distinct_shapes} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {min(invalid_verdicts)}")

    def can_match(shape: Column) -> Column:
        return (shape["labels"] <= num_labels) & (shape["path_chars"] <= length("path"))

    def build_key(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        return _rule_key(shape["verdict"], host, left("path", shape["path_chars"]))

    shapes_literal = from_json(lit(json.dumps(distinct_shapes)), _RULE_SHAPES_SCHEMA)
    return transform(F.filter(shapes_literal, can_match), build_key)
