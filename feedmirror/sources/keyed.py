"""Mirror tables that are much larger than their incremental loads and avoid a full shuffle on each load."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, regexp_extract
from pyspark.sql.types import LongType, StructField, StructType

from feedmirror.functions.text import fingerprint
from feedmirror.operators.joins import key_hashes, can_broadcast_key_hashes
from feedmirror.operators.key_filter import (
    build_key_filter,
    probe_key_filter,
    get_broadcast_filter_size,
)
from feedmirror.session import get_broadcast_threshold, cached, materialize
from feedmirror.sources.catalog import register_table
from feedmirror.sources.filesystem import Folder
from feedmirror.sources.tables import ORC, create_empty_df, orc_writer
from feedmirror.sources.versioned import INITIAL_LOAD_ID, Split, Version, VersionedTable

_BYTES_PER_BUCKET = 256 << 20
_MIN_BUCKETS = 8
_MAX_BUCKETS = 100_000


def suggest_bucket_count(table_bytes: int) -> int | None:
    """Return a bucket count for a table of this size, or None if it is small enough to shuffle."""
    n_buckets = table_bytes // _BYTES_PER_BUCKET
    return min(n_buckets, _MAX_BUCKETS) if n_buckets >= _MIN_BUCKETS else None


class _KeyHashedRows(NamedTuple):
    """Stored rows with their `key_hash`, and a function that distributes other hashes for a join with them."""

    rows: DataFrame
    bring: Callable[[DataFrame], DataFrame]

    def hit_by(self, hashes: DataFrame) -> DataFrame:
        return self.rows.join(self.bring(hashes), "key_hash", "left_semi").drop(
            "key_hash"
        )

    def missed_by(self, hashes: DataFrame) -> DataFrame:
        return self.rows.join(self.bring(hashes), "key_hash", "left_anti").drop(
            "key_hash"
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(VersionedTable):
    """A versioned table where a load shuffles only the rows that match its keys.

    Stored rows are joined against 64-bit hashes of the incoming keys without being shuffled. Matched rows are
    compared and merged as usual, and the rest are copied straight from the old files to the new ones. A hash
    collision only adds an extra row to the matched set.

    With `buckets`, the table is bucketed by that hash, so this works for a load of any size. The hash is a
    stored column because Spark cannot use buckets on a floating-point key. Without buckets, the hashes are
    broadcast if their count fits the session's broadcast threshold. Otherwise a Bloom filter is broadcast. Its
    false positive rate rises as it saturates, until the whole table is shuffled.

    Frequent loads, as in a stream or a backfill, can also skip copying the unmatched rows. They write a patch
    instead: all rows affected since the last full version, which override that version's rows on read
    (merge-on-read). Such a load scans only the matching buckets. SQL cannot read a patch, so catalog tables are
    never patched.
    """

    key: tuple[str, ...]
    buckets: int | None = None

    @contextmanager
    def split(
        self, version: Version, rows: DataFrame, may_patch: bool = False
    ) -> Iterator[Split]:
        base, patch = self._base_and_patch(version)
        load_hashes = key_hashes(rows, self.key)
        patch_hashes = key_hashes(patch, self.key)
        stored = self._in_place(base, load_hashes.union(patch_hashes))
        if not stored:
            with self._split_by_filter(version, base, rows) as split:
                yield split
            return
        new_hashes = (
            load_hashes.distinct().subtract(patch_hashes)
            if version.base
            else load_hashes
        )
        pruned = (
            stored._replace(rows=self._buckets_hit(stored.rows, load_hashes))
            if self._is_bucketed(base)
            else stored
        )
        with cached(pruned.hit_by(new_hashes).unionByName(patch)) as affected:
            if (
                may_patch
                and not self.catalog_name
                and self._is_cheaper_to_patch(version, base)
            ):
                yield Split(affected, base=base.number)
            else:
                yield Split(affected, stored.missed_by(load_hashes.union(patch_hashes)))

    @contextmanager
    def _split_by_filter(
        self, version: Version, base: Version, rows: DataFrame
    ) -> Iterator[Split]:
        """Split using a Bloom filter. Never produces a patch, since reading one requires the exact hashes."""
        snapshot = self._read(version)
        n_words = (
            not self.buckets
            and _exceeds_broadcast_threshold(self.spark, self._folder(base))
            and get_broadcast_filter_size(rows)
        )
        if not n_words:
            yield Split(snapshot)
            return
        bloom_filter = materialize(build_key_filter(rows, self.key, n_words))
        probed = probe_key_filter(snapshot, self.key, broadcast(bloom_filter))
        with cached(probed.filter("maybe_known").drop("maybe_known")) as affected:
            yield Split(affected, probed.filter("NOT maybe_known").drop("maybe_known"))

    def _read(self, version: Version) -> DataFrame:
        if not version.base:
            return super()._read(version)
        base, patch = self._base_and_patch(version)
        patch_hashes = key_hashes(patch, self.key)
        stored = self._in_place(base, patch_hashes) or _KeyHashedRows(
            self._hashed(self._read(base)), lambda hashes: hashes
        )
        return patch.unionByName(stored.missed_by(patch_hashes))

    def _write(
        self, version: Version, rows: DataFrame, unaffected: DataFrame | None
    ) -> None:
        # Patches are never bucketed, to avoid writing a small file for every bucket.
        if not self.buckets or version.base:
            super()._write(version, rows, unaffected)
            return
        bucketed = self._into_buckets(self._hashed(rows.to(self.schema)))
        snapshot = (
            bucketed
            if unaffected is None
            else bucketed.unionByName(self._hashed(unaffected))
        )
        with self._catalog_entry() as table_name:
            orc_writer(snapshot).bucketBy(self.buckets, "key_hash").saveAsTable(
                table_name, path=self.location(version)
            )
        self._folder(version).child(self._layout_marker).create()

    def _base_and_patch(self, version: Version) -> tuple[Version, DataFrame]:
        if not version.base:
            return version, create_empty_df(self.spark, self.schema)
        [base] = (
            candidate
            for candidate in self.versions()
            if candidate.number == version.base
        )
        return base, super()._read(version)

    def _is_cheaper_to_patch(self, version: Version, base: Version) -> bool:
        """Patches are cumulative, so compaction pays off once their total size reaches that of the base."""
        n_patches = version.number - base.number
        return n_patches * self._folder(version).size() / 2 < self._folder(base).size()

    def _in_place(self, whole: Version, hashes: DataFrame) -> _KeyHashedRows | None:
        """Prepare the stored rows for a bucketed or broadcast join, or return None if neither applies."""
        if self._is_bucketed(whole):
            return _KeyHashedRows(self._read_buckets(whole), self._deal_to_buckets)
        if not self.buckets and _is_worth_a_broadcast(hashes, self._folder(whole)):
            return _KeyHashedRows(self._hashed(self._read(whole)), broadcast)
        return None

    def _is_bucketed(self, whole: Version) -> bool:
        return self._folder(whole).child(self._layout_marker).exists()

    def _buckets_hit(self, bucketed: DataFrame, hashes: DataFrame) -> DataFrame:
        """Prune buckets that none of `hashes` map to, using the bucket id that Spark appends to each file name."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in hashes.select(pmod(F.hash("key_hash"), self.buckets))
            .distinct()
            .collect()
        ]
        bucket = regexp_extract(
            bucketed.metadataColumn("_metadata")["file_name"], r"_([0-9]+)\.", 1
        ).try_cast("int")
        return bucketed.filter(bucket.isin(bucket_ids))

    def _read_buckets(self, version: Version) -> DataFrame:
        schema = StructType([*self.schema, StructField("key_hash", LongType())])
        with self._catalog_entry() as table_name:
            register_table(
                self.spark,
                table_name,
                schema,
                ORC,
                self.location(version),
                bucket_by=("key_hash", self.buckets),
            )
            return self.spark.table(table_name)

    @property
    def _layout_marker(self) -> str:
        """A version without this marker was written or rewritten in another layout; the next load rebuckets it."""
        return f"_buckets_{self.buckets}"

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("key_hash", fingerprint(*self.key))

    def _into_buckets(self, hashed: DataFrame) -> DataFrame:
        return hashed.repartition(self.buckets, "key_hash")

    def _deal_to_buckets(self, hashes: DataFrame) -> DataFrame:
        # Match the bucket count, or Spark might shuffle the table instead of the hashes.
        return self._into_buckets(hashes.distinct()).hint("shuffle_hash")

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark reads and writes buckets only through a catalog table."""
        table_name = f"feedmirror_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class PersonTable(VersionedTable):
    """A person mirror where a load shuffles only the rows that match on number or document.

    As in `KeyedTable`, too many hashes to broadcast are replaced by a Bloom filter, which adds some false positives.
    """

    @contextmanager
    def split(
        self, version: Version, rows: DataFrame, may_patch: bool = False
    ) -> Iterator[Split]:
        snapshot = self._read(version)
        identifiers = rows.selectExpr("stack(2, hash, hash_dc) AS identifier").dropna()
        load_hashes = key_hashes(identifiers, ["identifier"])
        # An imported mirror may contain conflicting rows anywhere, which the first load has to resolve.
        if version.last_load == INITIAL_LOAD_ID:
            yield Split(snapshot)
            return
        if not _is_worth_a_broadcast(load_hashes, self._folder(version)):
            with self._split_by_filter(version, identifiers) as split:
                yield split
            return

        def hash_by(column: str, persons: DataFrame) -> _KeyHashedRows:
            return _KeyHashedRows(
                persons.withColumn("key_hash", fingerprint(column)), broadcast
            )

        by_document = hash_by("hash_dc", snapshot)
        by_number = hash_by("hash", by_document.missed_by(load_hashes))
        with cached(
            by_document.hit_by(load_hashes).union(by_number.hit_by(load_hashes))
        ) as affected:
            yield Split(affected, by_number.missed_by(load_hashes))

    @contextmanager
    def _split_by_filter(
        self, version: Version, identifiers: DataFrame
    ) -> Iterator[Split]:
        """Split using a Bloom filter sized by distinct identifiers, since a person is staged once per payment."""
        snapshot = self._read(version)
        distinct_hashes = key_hashes(identifiers, ["identifier"]).distinct()
        n_words = _exceeds_broadcast_threshold(
            self.spark, self._folder(version)
        ) and get_broadcast_filter_size(distinct_hashes)
        if not n_words:
            yield Split(snapshot)
            return
        bloom_filter = broadcast(
            materialize(build_key_filter(identifiers, ["identifier"], n_words))
        )
        by_document = probe_key_filter(
            snapshot, ["hash_dc"], bloom_filter
        ).withColumnRenamed("maybe_known", "has_document")
        probed = probe_key_filter(by_document, ["hash"], bloom_filter)
        is_affected = expr("has_document OR (maybe_known AND hash IS NOT NULL)")
        with cached(probed.filter(is_affected).select(*snapshot.columns)) as affected:
            yield Split(affected, probed.filter(~is_affected).select(*snapshot.columns))


def _is_worth_a_broadcast(hashes: DataFrame, table: Folder) -> bool:
    """Return whether the hashes fit the broadcast threshold while the table itself exceeds it."""
    return _exceeds_broadcast_threshold(
        hashes.sparkSession, table
    ) and can_broadcast_key_hashes(hashes)


def _exceeds_broadcast_threshold(spark: SparkSession, table: Folder) -> bool:
    return 0 < get_broadcast_threshold(spark) < table.size()
