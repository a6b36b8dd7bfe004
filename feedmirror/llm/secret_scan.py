"""Incrementally scan all file versions for secrets, never scanning the same content with the same rule twice.

Each file version is content-addressed by the SHA-256 of its text, its *blob*. The ledger has one row per scanned
(blob, rule version) pair, with the spans found. A scan identifies the missing pairs, scans one copy of each blob for
them, commits the results, and joins all findings back to the file versions. Only Spark SQL built-ins are used.
"""

from __future__ import annotations

import codecs
import operator
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from feedmirror.llm.secret_rules import RULES, Rule
from feedmirror.llm.texts import deduplicate_by_digest, text_digest, sanitize_text
from feedmirror.operators.joins import look_up, prefilter_by_keys
from feedmirror.session import select_constants, materialize
from feedmirror.sources.filesystem import Folder

_LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start: long, end: long>>"
_FINDINGS_TYPE = "array<struct<start: long, order: int, end: long, kind: string>>"
_UTF32_WIDTH = 4


@dataclass(frozen=True)
class ScanLedger:
    """A log of scan results, stored as one Parquet folder per scan under `path`. It stores positions, never secrets.

    A scan is committed once its folder is marked complete, so a failed scan can simply be retried. Concurrent scans
    may record the same pair twice, which is harmless.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        root = Folder(self.spark, self.path)
        commits = [
            root.child(f"scans/{scan_id}").uri
            for scan_id in root.child("complete").names()
        ]
        if not commits:
            return (
                select_constants(
                    self.spark, lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("row")
                )
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*commits)

    def scan(self, versions: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Update the ledger for each `text`, and return the input rows with their `findings`.

        A finding has a `kind`, plus a `start` and an exclusive `end` in code points. Findings are sorted by start,
        then by rule `order`. Findings from different rules may overlap.

        A null text is treated as empty and has no findings, and long texts are not truncated. Duplicate rows are
        preserved, and empty input gives empty output. All other columns, such as a path and a revision, are passed
        through, except that an existing `findings` column is overwritten.
        """
        rules = list(dict.fromkeys(rules))
        self._commit(_scan_blobs(self._unseen(versions, rules), rules))
        keyed_versions = versions.select(
            text_digest().alias("blob"), struct("*").alias("row")
        )
        findings = coalesce("findings", array().cast(_FINDINGS_TYPE))
        joined = look_up(keyed_versions, self._findings(rules), ["blob"], "left")
        return joined.select(
            col("row").withField("findings", findings).alias("row")
        ).select("row.*")

    def _unseen(self, versions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return one row per blob that still needs scanning, with its missing rule versions in `due`."""
        required = [rule.version for rule in rules]
        seen = (
            self.entries()
            .filter(col("rule").isin(required))
            .groupBy("blob")
            .agg(collect_set("rule").alias("seen"))
        )
        missing_rules = coalesce(
            array_except(lit(required), "seen"), lit(required)
        ).alias("due")
        blobs = versions.select(text_digest().alias("blob"), sanitize_text())
        scan_status = (
            blobs.select("blob")
            .distinct()
            .join(seen, "blob", "left")
            .select("blob", missing_rules)
        )
        pending = materialize(scan_status.filter("size(due) > 0"))
        # Each task deduplicates before the shuffle, and also drops already scanned texts when few blobs are pending.
        return deduplicate_by_digest(
            prefilter_by_keys(blobs, pending, ["blob"]), "blob"
        ).join(pending, "blob")

    def _commit(self, entries: DataFrame) -> None:
        root = Folder(self.spark, self.path)
        scan_id = uuid.uuid4().hex
        entries.write.parquet(root.child(f"scans/{scan_id}").uri)
        root.child(f"complete/{scan_id}").create()

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        order = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
            "int"
        )
        spans = (
            self.entries()
            .select("blob", order.alias("order"), inline("spans"))
            .filter("order > 0")
        )
        kind = element_at(lit([rule.kind for rule in rules]), col("order")).alias(
            "kind"
        )
        findings = sort_array(collect_set(struct("start", "order", "end", kind)))
        return spans.groupBy("blob").agg(findings.alias("findings"))


def redact(scanned: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each span of `text` covered by `findings` with `placeholder`, and drop the `findings` column.

    Texts without findings are unchanged. In the others, invalid UTF-8 bytes become U+FFFD, as they did for the scan.
    """
    # UTF-32 is fixed-width, so it allows slicing by offset. The array wrapper encodes it once, not once per slice.
    encoded = array(encode(sanitize_text(), "UTF-32"))
    redacted = transform(
        encoded, lambda utf32: array_join(_unredacted_segments(utf32), placeholder)
    )[0]
    text = when(size("findings") > 0, redacted).otherwise(col("text"))
    return scanned.withColumn("text", text).drop("findings")


def _unredacted_segments(utf32: Column) -> Column:
    """Return the substrings of a UTF-32 text before, between and after the spans covered by `findings`."""
    # With starts and ends sorted independently, the gaps lie exactly between the i-th end and the next start.
    gap_starts = concat(array(lit(0).cast("long")), sort_array("findings.end"))
    gap_ends = concat(
        "findings.start", array((F.length(utf32) / _UTF32_WIDTH).cast("long"))
    )
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | i.isin(lit(0), size("findings")),
    )

    def decode_segment(gap: Column) -> Column:
        content = substring(
            utf32,
            _UTF32_WIDTH * gap["start"] + 1,
            _UTF32_WIDTH * (gap["end"] - gap["start"]),
        )
        # Prepend a byte order mark so that the decoder does not mistake a leading U+FEFF for one.
        return decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")

    return transform(valid_gaps, decode_segment)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ledger rows for each blob's pending rule versions. All steps reuse the partitioning by blob."""
    scans = blobs.select(
        "blob", inline(array_compact(array(*map(_matches_and_gaps, rules))))
    )
    exploded = scans.select(
        "blob",
        "rule",
        posexplode_outer(arrays_zip("matches", "gaps")).alias("number", "step"),
    )
    length = F.length("step.matches")
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = exploded.withColumn(
        "end", F.sum(col("step.gaps") + length).over(running_window)
    )

    checks = [
        (col("rule") != rule.version) | col("step.matches").rlike(rule.check)
        for rule in rules
        if rule.check
    ]
    is_valid = reduce(operator.and_, checks, length.isNotNull())
    span = when(is_valid, struct((col("end") - length).alias("start"), "end"))
    return with_offsets.groupBy("blob", "rule").agg(
        sort_array(collect_list(span)).alias("spans")
    )


def _matches_and_gaps(rule: Rule) -> Column:
    """Return a pending rule's matches and the length of the gap before each, used to compute their offsets."""
    text = col("text")
    may_match = reduce(
        operator.or_, map(text.contains, rule.hints or [""])
    ) & text.rlike(rule.pattern)
    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    gaps = transform(split(text, rule.pattern), lambda gap: F.length(gap))

    def build_result(matches: Column, gaps: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            matches.alias("matches"),
            gaps.alias("gaps"),
        )

    scan_result = when(may_match, build_result(matches, gaps)).otherwise(
        build_result(array(), array())
    )
    return when(array_contains("due", rule.version), scan_result)
