"""The eight tables of the feed: staging, delta, duplicates and mirror, for payments and for persons."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedmirror import schemas
from feedmirror.operators.changes import PAYMENTS, Entity, KeyedEntity
from feedmirror.operators.persons import PERSONS
from feedmirror.sources.catalog import qualified_name
from feedmirror.sources.filesystem import Folder
from feedmirror.sources.keyed import KeyedTable, PersonTable
from feedmirror.sources.tables import AVRO, ORC, FileTable
from feedmirror.sources.versioned import VersionedTable

BY_DATE = ("date",)
BY_BATCH = ("batch", "date")

LAYERS = ("staging", "delta", "duplicates", "mirror")

_LAYOUT_FILE = "_layout.json"
_PAYMENT_SCHEMAS = (
    schemas.PAYMENT_STAGING,
    schemas.PAYMENT_DELTA,
    schemas.PAYMENT_DUPLICATES,
    schemas.PAYMENT_MIRROR,
)
_PERSON_SCHEMAS = (
    schemas.PERSON_STAGING,
    schemas.PERSON_DELTA,
    schemas.PERSON_DUPLICATES,
    schemas.PERSON_MIRROR,
)


class LayoutConflictError(ValueError):
    """The layout options conflict with each other or with the store's existing layout."""


@dataclass(frozen=True)
class Branch:
    """One entity's four tables. A load writes one partition of the first three, which a rerun overwrites.

    Streamed persons have a fifth table, `sightings`, with the observations that their mirror is derived from.
    """

    root: str
    entity: Entity
    staging: FileTable
    delta: FileTable
    duplicates: FileTable
    mirror: VersionedTable
    sightings: KeyedTable | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        entity: Entity,
        layer_schemas: tuple[StructType, StructType, StructType, StructType],
        *,
        staging_format: str = ORC,
        partition_by: tuple[str, ...] = BY_DATE,
        database: str | None = None,
        buckets: int | None = None,
    ) -> Branch:
        """Define an entity's tables under `root`. Use `buckets` for large keyed tables with incremental loads."""
        if buckets and entity.full_snapshots:
            raise LayoutConflictError(
                "a full snapshot affects every row, so its mirror cannot be bucketed"
            )
        if partition_by == BY_BATCH and entity.full_snapshots:
            raise LayoutConflictError(
                "a batch of a stream is no full snapshot: it would delete every row that it lacks"
            )

        def build_table(layer: str, schema: StructType) -> FileTable | VersionedTable:
            table_name = f"{entity.name}_{layer}"
            path = f"{root}/{table_name}"
            catalog_name = database and qualified_name(database, table_name)
            if layer != "mirror":
                storage_schema = schemas.with_string_columns(schema, partition_by)
                file_format = staging_format if layer == "staging" else ORC
                return FileTable(
                    spark, path, storage_schema, partition_by, file_format, catalog_name
                )
            if entity.full_snapshots:
                return VersionedTable(spark, path, schema, catalog_name)
            if isinstance(entity, KeyedEntity):
                return KeyedTable(
                    spark, path, schema, catalog_name, key=entity.key, buckets=buckets
                )
            return PersonTable(spark, path, schema, catalog_name)

        branch = cls(root, entity, *map(build_table, LAYERS, layer_schemas))
        if isinstance(entity, KeyedEntity) or partition_by != BY_BATCH:
            return branch
        path = f"{root}/{entity.name}_sightings"
        schema = branch.mirror.schema
        return replace(
            branch,
            sightings=KeyedTable(
                spark, path, schema, key=("hash_dc",), buckets=buckets
            ),
        )

    @property
    def is_streamed(self) -> bool:
        return self.delta.partition_by == BY_BATCH

    @property
    def spark(self) -> SparkSession:
        return self.mirror.spark

    def tables(self) -> dict[str, FileTable | VersionedTable]:
        return {f"{self.entity.name}_{layer}": getattr(self, layer) for layer in LAYERS}

    def side_table(self, name: str, schema: StructType) -> VersionedTable:
        """Return an auxiliary table under this branch's root, where the same access controls apply."""
        return VersionedTable(
            self.spark, f"{self.root}/{self.entity.name}_{name}", schema
        )


class Store(NamedTuple):
    """The payment and person branches. Only the person branch holds plaintext PII, so it is stored separately."""

    payments: Branch
    persons: Branch

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        payment_root: str,
        person_root: str,
        *,
        database: str | None = None,
        full_snapshots: bool = False,
        partition_by: tuple[str, ...] = BY_DATE,
        buckets: int | None = None,
    ) -> Store:
        """Define a store without accessing storage; a table that was never written reads as empty.

        With `database`, writes keep the catalog tables created by `create_store` in sync. A store written by a
        stream is partitioned `BY_BATCH`. With `buckets`, loads do not shuffle the payment mirror.
        """
        shorter, longer = sorted(
            (root.rstrip("/") + "/" for root in (payment_root, person_root)), key=len
        )
        if longer.startswith(shorter):
            raise ValueError("payments and persons need separate locations")
        payments, persons = (
            replace(entity, full_snapshots=full_snapshots)
            for entity in (PAYMENTS, PERSONS)
        )
        layout = {
            "partition_by": partition_by,
            "database": database,
            "buckets": buckets,
        }
        return cls(
            Branch.at(
                spark,
                payment_root,
                payments,
                _PAYMENT_SCHEMAS,
                staging_format=AVRO,
                **layout,
            ),
            Branch.at(spark, person_root, persons, _PERSON_SCHEMAS, **layout),
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        payment_root: str,
        person_root: str,
        database: str | None = None,
        **options,
    ) -> Store:
        """Open a store with its existing layout. `options` for `at` fill in unset values and must match the rest."""
        root = Folder(spark, payment_root)
        layout = (
            json.loads(root.read_file(_LAYOUT_FILE))
            if root.child(_LAYOUT_FILE).exists()
            else {}
        )
        # Even without a layout file, the partitioning can be inferred from the delta tables' folders.
        delta_folders = (
            Folder(spark, branch.delta.path)
            for branch in cls.at(spark, payment_root, person_root)
        )
        top_level_columns = {
            name.partition("=")[0]
            for folder in delta_folders
            for name in folder.names()
        }
        for columns in (BY_DATE, BY_BATCH):
            if columns[0] in top_level_columns or layout.get("partition_by") == list(
                columns
            ):
                layout["partition_by"] = columns
        for name, value in options.items():
            if layout.setdefault(name, value) != value:
                raise LayoutConflictError(
                    f"the store has {name} = {layout[name]}, not {value}"
                )
        return cls.at(spark, payment_root, person_root, database=database, **layout)

    @property
    def layout(self) -> dict:
        """The options of `at` that determine the storage layout."""
        return {
            "full_snapshots": self.payments.entity.full_snapshots,
            "partition_by": self.payments.delta.partition_by,
            "buckets": getattr(self.payments.mirror, "buckets", None),
        }

    def record_layout(self) -> Store:
        """Persist the layout for later calls to `open`, unless one is already saved."""
        root = Folder(self.spark, self.payments.root)
        if not root.child(_LAYOUT_FILE).exists():
            root.write_file(_LAYOUT_FILE, json.dumps(self.layout).encode())
        return self

    @property
    def spark(self) -> SparkSession:
        return self.payments.spark

    def tables(self) -> dict[str, FileTable | VersionedTable]:
        return self.payments.tables() | self.persons.tables()
