"""Change data capture for persons, who are matched by document but deduplicated by personal number.

A row with a number is deduplicated against rows with the same number. A row without one is deduplicated against
all rows for its document, including those with a number, so it is superseded once the number arrives. A single key
such as `coalesce(hash, hash_dc)` would keep both rows. Each row therefore belongs to up to two dedup groups, which
are resolved in one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from feedmirror.functions.aggregates import (
    descending_timestamp_key,
    nulls_last_sort_key,
)
from feedmirror.functions.text import fingerprint, name_based_uuid
from feedmirror.operators.changes import (
    AUDIT_COLUMNS,
    ChangeSet,
    Entity,
    any_changed,
    with_known_prefix,
    fill_nulls_from_mirror,
    is_insert,
    soft_delete_flag,
    get_snapshot_deletes,
)
from feedmirror.operators.fan_out import skew_aware_join
from feedmirror.operators.groups import collapse_copies, expand_copies, first_per_key
from feedmirror.operators.joins import look_up, prefilter_by_keys
from feedmirror.operators.owners import apply_by_owner, is_large
from feedmirror.runs import Run, with_audit_columns
from feedmirror.schemas import (
    KEY_LINK,
    PERSON_DELTA,
    PERSON_DUPLICATES,
    PERSON_FIELDS,
    PERSON_MIRROR,
)
from feedmirror.session import select_constants

DEDUP_GROUP_KEY = ("by_number", "contest")

_FLAGS = ("deleted_flag", "default_flag")
_PAIR_COLUMNS = (*PERSON_FIELDS, "nk", "dws_act", *_FLAGS, *AUDIT_COLUMNS, "pair_id")


@dataclass(frozen=True, kw_only=True)
class PersonEntity(Entity):
    @property
    def tie_breakers(self) -> tuple[str, ...]:
        return *PERSON_FIELDS, "nk", *_FLAGS

    def capture(self, staged: DataFrame, mirror: DataFrame, run: Run) -> ChangeSet:
        pairs = self._pairs(staged, mirror, run)
        precedence = {
            "is_delete": expr("dws_act <=> 'D'"),
            "age": descending_timestamp_key("insert_date"),
        }
        ranked = pairs.withColumns(precedence).withColumn(
            "rank", nulls_last_sort_key(*precedence, *_PAIR_COLUMNS)
        )
        dedup_groups = _resolve_dedup_groups(
            _explode_relevant_dedup_groups(ranked, staged, mirror)
        )
        deduplicated = dedup_groups.filter("by_number OR hash IS NULL")
        delta = deduplicated.withColumn("dws_uniact", lit("I")).select(
            *PERSON_DELTA.names
        )
        return ChangeSet(
            delta,
            _flag_duplicates(pairs, dedup_groups),
            shared_steps=(pairs, dedup_groups),
        )

    def versions(self, log: DataFrame) -> DataFrame:
        deleted_flag = soft_delete_flag() if self.full_snapshots else lit("N")
        return log.withColumns(
            {"deleted_flag": deleted_flag, "default_flag": lit("N")}
        ).select(*PERSON_MIRROR.names)

    def newest(self, versions: DataFrame) -> DataFrame:
        return current_persons(
            latest_per_dedup_group(_explode_relevant_dedup_groups(versions, versions))
        )

    def _pairs(self, staged: DataFrame, mirror: DataFrame, run: Run) -> DataFrame:
        """Join staged rows to mirror rows by document, label the changes and fill nulls from the mirror.

        A person is staged once per payment, so duplicates are collapsed into a `copies` count before the join.
        `pair_id` distinguishes pairs that become identical after null filling.
        """
        incoming = with_audit_columns(staged, run).select(
            *PERSON_FIELDS, *AUDIT_COLUMNS
        )
        existing = with_known_prefix(mirror, ["hash_dc"])

        def join_to_mirror(df: DataFrame) -> DataFrame:
            return skew_aware_join(collapse_copies(df), existing, ["hash_dc"], "left")

        is_address_change = ~any_changed(["hash"]) & any_changed(["ad"])
        new_person_key = name_based_uuid("date", "hash", "hash_dc")
        matched = apply_by_owner(incoming, "hash_dc", join_to_mirror).withColumns(
            {
                "dws_act": when(is_insert(), "I").when(is_address_change, "U"),
                "nk": coalesce("known_nk", new_person_key),
                "pair_id": fingerprint(*incoming.columns, "copies", "known_hash"),
                **{flag: col(f"known_{flag}") for flag in _FLAGS},
            }
        )
        filled = fill_nulls_from_mirror(
            matched, [name for name in PERSON_FIELDS if name != "hash_dc"]
        )
        pairs = filled.select(*_PAIR_COLUMNS, "copies")
        if self.full_snapshots:
            deletes = get_snapshot_deletes(
                staged.select("hash_dc").distinct(), mirror, run
            )
            pairs = pairs.unionByName(
                deletes.withColumn("copies", lit(0)), allowMissingColumns=True
            )
        return pairs


PERSONS = PersonEntity(name="person")


def explode_dedup_groups(df: DataFrame) -> DataFrame:
    """Emit each row once for its document and once for its number (`by_number`), if any, with the hash in `contest`."""
    stack_expr = "stack(2, true, hash, false, hash_dc) AS (by_number, contest)"
    return df.selectExpr("*", stack_expr).filter("contest IS NOT NULL")


def latest_per_dedup_group(candidates: DataFrame) -> DataFrame:
    """Return the latest version per personal number (`by_number` is true) and per document (false)."""
    return first_per_key(candidates, DEDUP_GROUP_KEY, PERSONS.version_order())


def current_persons(latest_versions: DataFrame) -> DataFrame:
    """Drop document-group rows that have a personal number; they only serve to supersede versions without one."""
    return latest_versions.filter("by_number OR hash IS NULL").drop(*DEDUP_GROUP_KEY)


def key_link(person_mirror: DataFrame) -> DataFrame:
    """Map document hashes to person keys, excluding personal data. Neither column is unique."""
    return person_mirror.select(*KEY_LINK.names)


def all_versions(person_mirror: DataFrame, person_delta: DataFrame) -> DataFrame:
    """Return every recorded version of every person, regardless of flags or change label."""
    columns = ["nk", "insert_date", *PERSON_FIELDS]
    return person_mirror.select(*columns).union(person_delta.select(*columns))


def _explode_relevant_dedup_groups(df: DataFrame, *sources: DataFrame) -> DataFrame:
    """Apply `explode_dedup_groups`, pruning irrelevant groups from large inputs to shrink the shuffle.

    A document's group cannot affect the result if the document always has a personal number in `sources`.
    """
    candidates = explode_dedup_groups(df)
    if not is_large(*sources):
        return candidates
    # The null is a sentinel for the personal number groups, which are always kept.
    documents = select_constants(
        df.sparkSession, lit(None).cast("string").alias("document")
    )
    for source in sources:
        documents = documents.union(source.filter("hash IS NULL").select("hash_dc"))
    keyed_candidates = candidates.withColumn(
        "document", expr("IF(by_number, NULL, hash_dc)")
    )
    return prefilter_by_keys(keyed_candidates, documents.distinct(), ["document"]).drop(
        "document"
    )


def _resolve_dedup_groups(ranked: DataFrame) -> DataFrame:
    """Return the top-ranked pair and the candidate count (`entrants`) for each dedup group.

    Document groups are included only if they contain a pair without a personal number.
    """
    dedup_groups = ranked.groupBy(*DEDUP_GROUP_KEY).agg(
        F.min("rank").alias("winner"),
        F.sum("copies").alias("entrants"),
        expr("any(hash IS NULL) AS lacks_number"),
    )
    winner_cols = (f"winner.{name}" for name in _PAIR_COLUMNS)
    return dedup_groups.filter("by_number OR lacks_number").select(
        *DEDUP_GROUP_KEY, "entrants", *winner_cols
    )


def _flag_duplicates(pairs: DataFrame, dedup_groups: DataFrame) -> DataFrame:
    """Return all copies of the pairs whose primary dedup group has more than one candidate.

    `effective_flag` is set on one copy of the top-ranked pair.
    """
    candidates = pairs.selectExpr(
        "*", "hash IS NOT NULL AS by_number", "coalesce(hash, hash_dc) AS contest"
    )
    duplicate_groups = dedup_groups.filter("entrants > 1").select(
        *DEDUP_GROUP_KEY, col("pair_id").alias("winner_id")
    )
    flag_cols = {
        "effective_flag": expr("pair_id = winner_id AND copy_no = 1"),
        "algorithm_ncode": lit(0),
    }
    duplicates = expand_copies(look_up(candidates, duplicate_groups, DEDUP_GROUP_KEY))
    return duplicates.withColumns(flag_cols).select(*PERSON_DUPLICATES.names, "date")
