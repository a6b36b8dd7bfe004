"""Allow and block URLs by host and path prefix, with a sort-merge range join.

The sort key is the host with its labels reversed, followed by the path: `www.example.com/en/1` becomes
`com.example.www//en/1`. A rule covers the interval of all keys prefixed by its own key, so any two intervals are nested
or disjoint. Rules also match subdomains, so each URL gets a key for its host and for each parent domain. Rules and URLs
are range-partitioned and sorted, and a single sweep per range tracks the active rules on a stack. Neither side is
broadcast or held in memory, so a blocklist can be as large as the crawl.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    pandas_udf,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

from feedmirror.llm.tasks import ship_library
from feedmirror.operators.joins import null_safe_join
from feedmirror.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50
_MATCH_SCHEMA = (
    "host string, path string, rule_host string, rule_path string, verdict string"
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and that rule's `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. Ties in rule length go to the longer host, then to `block`. If no rule matches, `rule`
    is null and the verdict is `default`. Host normalization only lowercases A-Z, so a port or a user name is treated
    as part of the host.

    A null URL, or one without `://`, has an empty host and path. A null rule path is treated as empty, and rules
    without a host or verdict are ignored. URLs are never truncated, duplicate rows are preserved, and empty input
    gives empty output. Existing columns are kept unless they share a name with one of the four added columns.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("page"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    valid_rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("rule_host", "rule_path").alias("rule")
    precedence = struct(
        length(rule), length("rule_host"), col("verdict") == BLOCK, "verdict", rule
    )
    matches = _find_matching_rules(
        materialize(parsed.select("host", "path").distinct()), valid_rules.distinct()
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )

    page = col("page")
    verdict = coalesce("winner.verdict", lit(default))
    for name, value in dict(
        host=col("host"), path=col("path"), rule=col("winner.rule"), verdict=verdict
    ).items():
        page = page.withField(name, value)
    return (
        null_safe_join(parsed, best_matches, ["host", "path"], "left")
        .select(page.alias("page"))
        .select("page.*")
    )


def _find_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rule with the longest matching path prefix for each URL and each of its domains."""
    ship_library(urls.sparkSession)
    labels = reverse(split("host", r"\."))
    max_depth = rules.agg(F.max(size(labels))).first()[0] or 1

    def sort_key(domain_labels: Column) -> Column:
        return concat(array_join(domain_labels, "."), lit("/"), "path").alias("key")

    exploded = urls.withColumn(
        "depth", explode(sequence(lit(1), least(size(labels), lit(max_depth))))
    )
    points = exploded.select(
        sort_key(F.slice(labels, 1, col("depth"))),
        "host",
        "path",
        lit(None).alias("verdict"),
    )
    intervals = rules.select(sort_key(labels), "host", "path", "verdict")
    entries = intervals.union(points)
    bucketed = entries.withColumn(
        "range", explode(_overlapping_ranges(_compute_range_boundaries(entries)))
    )
    # Rules sort before URLs with the same key, and `block` sorts last among them so it ends up on top of the stack.
    order = [
        "range",
        "key",
        col("verdict").isNull(),
        col("verdict") == BLOCK,
        "verdict",
    ]
    return (
        bucketed.repartition("range")
        .sortWithinPartitions(*order)
        .mapInArrow(_sweep_rule_intervals, _MATCH_SCHEMA)
    )


def _compute_range_boundaries(entries: DataFrame) -> list[tuple[str, str]]:
    """Return the `(key, host)` boundaries that split the entries into ranges of roughly equal size.

    A large host is split by path, and a key shared by many hosts under one parent domain is split by host.
    """
    n_ranges = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        entries.select("key", "host")
        .orderBy(xxhash64("key", "host"))
        .limit(n_ranges * _SAMPLES_PER_RANGE)
    )
    return sorted(map(tuple, sample.collect()))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _overlapping_ranges(boundaries: list[tuple[str, str]]) -> Column:
    """Return an array of range IDs: the range containing a URL, or every range that a rule's interval overlaps."""

    def get_range_ids(key: str, host: str, is_rule: bool) -> list[int]:
        if not is_rule:
            return [bisect_right(boundaries, (key, host))]
        last = bisect_right(
            boundaries, key, key=lambda boundary: boundary[0][: len(key)]
        )
        return list(range(bisect_right(boundaries, (key,)), last + 1))

    @pandas_udf("array<int>")
    def range_ids_udf(
        keys: pd.Series, hosts: pd.Series, is_rule: pd.Series
    ) -> pd.Series:
        return pd.Series(map(get_range_ids, keys, hosts, is_rule))

    return range_ids_udf("key", "host", col("verdict").isNotNull())


def _sweep_rule_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rule_stack: list[tuple[str, ...]] = []
    for batch in batches:
        matches = []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if verdict is not None:
                rule_stack.append((key, host, path, verdict))
            elif rule_stack:
                matches.append((host, path, *rule_stack[-1][1:]))
        if matches:
            yield pa.record_batch(
                [*map(list, zip(*matches))],
                ["host", "path", "rule_host", "rule_path", "verdict"],
            )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
