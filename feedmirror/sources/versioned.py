"""A versioned table where each write publishes a new snapshot, usually derived from the previous one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmirror.schemas import with_string_columns
from feedmirror.sources.catalog import set_table_location
from feedmirror.sources.filesystem import Folder, OwnedFolder
from feedmirror.sources.tables import (
    FileTable,
    escape_folder_name,
    create_empty_df,
    orc_writer,
)

INITIAL_LOAD_ID = ""

# Number of superseded versions to retain so that in-flight queries can finish reading them.
_GRACE_VERSIONS = 2


class OutOfOrderLoadError(Exception):
    """The table already includes a later load."""


@dataclass(frozen=True, order=True)
class Version:
    """One snapshot of the table. `last_load` is the latest load date or batch id that it includes.

    A version with a `base` is a patch: it stores only the rows affected since that base version.
    """

    number: int
    last_load: str
    base: int | None = None

    @classmethod
    def parse(cls, name: str) -> Version:
        prefix, _, last_load = name.partition("_")
        number, _, base = prefix.partition("-on-")
        return cls(int(number), last_load, int(base) if base else None)

    @property
    def name(self) -> str:
        base_suffix = f"-on-{self.base:08d}" if self.base else ""
        return escape_folder_name(f"{self.number:08d}{base_suffix}_{self.last_load}")


_INITIAL_VERSION = Version(0, INITIAL_LOAD_ID)


class Split(NamedTuple):
    """A snapshot split into the rows that a load may change and the remaining rows.

    The remaining rows are either copied to the next version as `unaffected`, or stay in the version numbered `base`.
    """

    affected: DataFrame
    unaffected: DataFrame | None = None
    base: int | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each version to its own ORC folder and publishes it with a single commit marker.

    Overwriting a folder that the same query reads would destroy its data. With versioning, readers see either
    the complete old snapshot or the complete new one, and a rerun can start from the snapshot it originally read.

    A stream or backfill deletes the obsolete versions that it wrote itself. Versions from earlier runs are only
    listed, by `superseded`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    catalog_name: str | None = None
    _made: dict[Version, list[OwnedFolder]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return sorted(
            Version.parse(unquote(name))
            for name in Folder(self.spark, self._markers).names()
        )

    def current_version(self) -> Version:
        return max(self.versions(), default=_INITIAL_VERSION)

    def version_before(self, load_id: str) -> Version:
        """Return a load's starting version. Only the latest load can be rerun: an older one would undo later ones."""
        versions = self.versions()
        if versions and versions[-1].last_load > load_id:
            raise OutOfOrderLoadError(
                f"cannot apply {load_id}: {self.path} already includes {versions[-1].last_load}"
            )
        return max(
            (version for version in versions if version.last_load < load_id),
            default=_INITIAL_VERSION,
        )

    def last_load(self) -> str:
        return self.current_version().last_load

    def location(self, version: Version) -> str:
        return f"{self.path}/version={version.name}"

    def read(self) -> DataFrame:
        return self._read(self.current_version())

    def read_before(self, load_id: str) -> DataFrame:
        return self._read(self.version_before(load_id))

    @contextmanager
    def split(
        self, version: Version, rows: DataFrame, may_patch: bool = False
    ) -> Iterator[Split]:
        """Split a snapshot by what the incoming `rows` may change. Without a key, every row is affected."""
        yield Split(self._read(version))

    def split_before(
        self, load_id: str, rows: DataFrame, may_patch: bool = False
    ) -> AbstractContextManager[Split]:
        return self.split(self.version_before(load_id), rows, may_patch)

    def replace(
        self, rows: DataFrame, last_load: str | None = None, split: Split | None = None
    ) -> None:
        self.publish(self.prepare(rows, last_load, split))

    def prepare(
        self, rows: DataFrame, last_load: str | None = None, split: Split | None = None
    ) -> Version:
        """Write the next version without publishing it. Given a `split`, `rows` replace its affected rows."""
        _, unaffected, base = split or Split(rows)
        number = max((version.number for version in self._written()), default=0) + 1
        version = Version(
            number, self.last_load() if last_load is None else last_load, base
        )
        self._made[version] = [OwnedFolder(self.spark, self.location(version))]
        self._write(version, rows, unaffected)
        return version

    def publish(self, version: Version) -> None:
        """Make a prepared version current, update the catalog and delete this instance's obsolete versions."""
        self._made[version].insert(
            0, OwnedFolder(self.spark, f"{self._markers}/{version.name}")
        )
        if self.catalog_name:
            set_table_location(self.spark, self.catalog_name, self.location(version))
        recent = sorted(self._made)[-1 - _GRACE_VERSIONS :]
        for obsolete in _find_obsolete_versions(
            self._made, [*recent, self.version_before(version.last_load)]
        ):
            for folder in self._made.pop(obsolete):
                folder.remove()

    def consolidate(self) -> None:
        """Compact the current version into a full snapshot if it is a patch."""
        current = self.current_version()
        if current.base:
            with self.split(current, create_empty_df(self.spark, self.schema)) as split:
                self.replace(split.affected, split=split)

    def all_states(self) -> FileTable:
        """Return every written version, published or not, as one table partitioned by `version`."""
        return FileTable(
            self.spark,
            self.path,
            with_string_columns(self.schema, ["version"]),
            ("version",),
        )

    def superseded(self) -> list[str]:
        """List folders that neither readers nor a rerun of the last load need, for a retention job to delete."""
        current = self.current_version()
        older = [version for version in self._written() if version < current]
        return list(
            map(
                self.location,
                _find_obsolete_versions(
                    older, [current, self.version_before(current.last_load)]
                ),
            )
        )

    @property
    def _markers(self) -> str:
        return f"{self.path}/_published"

    def _folder(self, version: Version) -> Folder:
        return Folder(self.spark, self.location(version))

    def _written(self) -> list[Version]:
        return [Version.parse(name) for name in self.all_states().partitions()]

    def _read(self, version: Version) -> DataFrame:
        if version == _INITIAL_VERSION:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).orc(self.location(version))

    def _write(
        self, version: Version, rows: DataFrame, unaffected: DataFrame | None
    ) -> None:
        output_df = rows if unaffected is None else rows.unionByName(unaffected)
        orc_writer(output_df.to(self.schema)).mode("append").save(
            self.location(version)
        )


def _find_obsolete_versions(
    versions: Iterable[Version], retained: Iterable[Version]
) -> list[Version]:
    """Return the versions that are neither retained nor the base of a retained version."""
    required_numbers = {
        number for version in retained for number in (version.number, version.base)
    }
    return [version for version in versions if version.number not in required_numbers]
