"""Recompute stored pseudonyms, either to rotate the salt or to repair incorrect hashes written by a load.

New hashes are computed once per person from the plaintext values, so the payment side only ever receives
old-to-new hash mappings.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedmirror.functions.pseudonyms import (
    MISSING_NUMBER_VALUES,
    Salt,
    normalize_personal_number,
)
from feedmirror.operators.hot_keys import HotKeys
from feedmirror.operators.records import pseudonymize
from feedmirror.session import cached, materialize
from feedmirror.sources.store import Store
from feedmirror.sources.versioned import VersionedTable


class HashMapping(NamedTuple):
    """Lookup tables from stored to new hashes: `hash_dc` to `new_hash_dc`, and `hash` to `new_hash`."""

    documents: DataFrame
    numbers: DataFrame

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add `new_hash_dc` and `new_hash`; each is null if the old hash is not found on the person side."""
        with_document_hash = HotKeys.find(df, ["hash_dc"]).join(
            df, self.documents, "left"
        )
        return HotKeys.find(df, ["hash"]).join(
            with_document_hash, self.numbers.dropna(), "left"
        )


def build_hash_mapping(person_tables: Sequence[DataFrame], salt: Salt) -> HashMapping:
    """Rehash the plaintext values. If a stored hash has several plaintext values, the minimum is used."""
    persons = reduce(
        DataFrame.union,
        (table.select("hash_dc", "dc", "hash", "gn") for table in person_tables),
    )
    # Deduplicate first, because Spark uses a sort-based aggregate for min() on strings.
    persons = materialize(persons.distinct())
    return HashMapping(
        persons.groupBy("hash_dc").agg(salt.hash(F.min("dc")).alias("new_hash_dc")),
        persons.groupBy("hash").agg(
            salt.hash(F.min(normalize_personal_number())).alias("new_hash")
        ),
    )


def rotate_payments(
    payments: DataFrame,
    hashes: HashMapping,
    target: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Write rehashed payments to `target` without deduplicating, and quarantine those with unknown documents."""
    with _rehash_payments(payments, hashes, quarantine) as rehashed:
        target.replace(rehashed)


def rotate_store(old_store: Store, new_store: Store, new_salt: Salt) -> VersionedTable:
    """Initialize a new store from both mirrors of an old one, ready for loads with the new salt.

    Rows that resolve to the same payment or person are merged. Returns the quarantine table, kept in the old
    store, of the payments that were not migrated because their document is unknown.
    """
    persons = old_store.persons
    payments = old_store.payments
    hashes = build_hash_mapping(
        [persons.mirror.read(), persons.delta.read(), persons.staging.read()], new_salt
    )
    quarantine = payments.side_table("unknown_documents", payments.mirror.schema)
    with _rehash_payments(
        payments.mirror.read(), hashes, quarantine
    ) as rehashed_payments:
        new_store.payments.mirror.replace(
            payments.entity.newest(rehashed_payments), payments.mirror.last_load()
        )
    rehashed_persons = pseudonymize(persons.mirror.read(), new_salt)
    new_store.persons.mirror.replace(
        persons.entity.newest(rehashed_persons), persons.mirror.last_load()
    )
    return quarantine


def repair_staged_pseudonyms(store: Store, salt: Salt) -> None:
    """Correct staged hashes computed with a different salt, and set the hashes of missing numbers to null.

    A hashed placeholder would merge everyone without a number into one person. The corrections are derived
    from the person rows, so those are rewritten last to make an interrupted repair safe to retry.
    """
    documents, numbers = build_hash_mapping([store.persons.staging.read()], salt)
    corrections = HashMapping(
        materialize(documents.filter("new_hash_dc != hash_dc")),
        materialize(numbers.filter("new_hash != hash")),
    )
    is_placeholder = col("hash").isin(
        "", *(salt.hash(lit(value)) for value in MISSING_NUMBER_VALUES)
    )
    corrected_columns = {
        "hash_dc": coalesce("new_hash_dc", "hash_dc"),
        "hash": when(~is_placeholder, coalesce("new_hash", "hash")),
    }
    store.payments.staging.rewrite(
        lambda df: corrections.add_to(df).withColumns(corrected_columns)
    )
    store.persons.staging.rewrite(lambda df: pseudonymize(df, salt))


@contextmanager
def _rehash_payments(
    payments: DataFrame, hashes: HashMapping, quarantine: VersionedTable
) -> Iterator[DataFrame]:
    """Quarantine payments with unknown documents, and yield the rest with their new hashes."""
    with cached(hashes.add_to(payments)) as joined:
        quarantine.replace(joined.filter("new_hash_dc IS NULL"))
        matched = joined.filter("new_hash_dc IS NOT NULL").drop("hash_dc", "hash")
        yield matched.withColumnsRenamed({"new_hash_dc": "hash_dc", "new_hash": "hash"})
