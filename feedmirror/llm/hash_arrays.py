"""A sharded hash map of integer rows, stored as sorted arrays that tasks memory-map.

Values use a columnar layout of shape (n_values, n_rows). The leading bits of a row's hash determine its shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa

from feedmirror.llm.arrays import hash_columns, sizes_to_offsets
from feedmirror.llm.tasks import SharedFiles

_MAX_OPEN_SHARDS = 2048
_ENTRIES_PER_SLOT = 32


class _Shard(NamedTuple):
    """Array views of one shard. Entries with key prefix `slot` span `directory[slot]` to `directory[slot + 1]`."""

    directory: np.ndarray
    entries: np.ndarray
    byte_pairs: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ShardedHashMap:
    """A map from 64-bit hashes to `n_values` integers, stored as one sorted array per shard.

    The leading bits of a hash select the shard and the next bits select a slot within it, so neither is stored.
    Each entry holds `entry_bytes` of the remaining hash, with the low bits replaced by an index into the shard's
    dictionary of distinct values. Counts have low cardinality, so the dictionary is small. With six-byte entries and
    a thousand distinct values, the false positive rate is about one in ten billion.
    """

    files: SharedFiles
    name: str
    n_values: int
    shard_bits: int
    entry_bytes: Literal[4, 6, 8] = 6

    def write(
        self, shard_id: int, sorted_hashes: np.ndarray, values: np.ndarray
    ) -> None:
        encoded = pa.array(hash_columns(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[codes] = np.arange(len(codes))
        n_slots = 1 << (len(codes) // _ENTRIES_PER_SLOT).bit_length()
        slots, keys = self._locate(sorted_hashes, n_slots, len(distinct_indices))
        header = np.array([n_slots, len(distinct_indices)])
        directory = sizes_to_offsets(np.bincount(slots, minlength=n_slots))
        entries = (
            (keys | codes.astype(np.uint64))
            .view(np.uint8)
            .reshape(-1, 8)[:, : self.entry_bytes]
        )
        self.files.publish(
            f"{self.name}-{shard_id}",
            header,
            values[:, distinct_indices],
            directory.astype(np.int32),
            entries,
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for each hash, or zeros if missing. Shards are searched once each, in ascending order."""
        # Only the leading bits need ordering, so pack the index into the low bits and sort, which is faster than argsort.
        index_mask = _rank_mask(len(hashes))
        packed = hashes & ~index_mask
        result = np.zeros((self.n_values, len(hashes)), np.int64)
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        shard_starts = (
            np.arange(1, 1 << self.shard_bits, dtype=np.uint64)
            << 1
            << (63 - self.shard_bits)
        )
        for shard_id, chunk in enumerate(
            np.split(packed, packed.searchsorted(shard_starts))
        ):
            if len(chunk) and len((shard := self._open(shard_id)).entries):
                indices = (chunk & index_mask).view(np.int64)
                hits, codes = self._search(shard, hashes.take(indices))
                indices = indices.take(hits)
                for result_column, values in zip(result, shard.values):
                    result_column[indices] = values.take(codes)
        return result

    def value_frequencies(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values in a shard and the number of entries with each."""
        _, entries, _, values = self._read(shard_id)
        codes = entries >> self._spare_bits & _rank_mask(values.shape[1])
        return values, np.bincount(codes.view(np.int64), minlength=values.shape[1])

    @property
    def _spare_bits(self) -> int:
        return 64 - 8 * self.entry_bytes

    def _locate(
        self, hashes: np.ndarray, n_slots: int, n_distinct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's slot and its entry with the dictionary index bits zeroed."""
        suffixes = hashes << self.shard_bits
        slot_bits = n_slots.bit_length() - 1
        return hash_to_shard(
            suffixes, slot_bits
        ), suffixes << slot_bits >> self._spare_bits & ~_rank_mask(n_distinct)

    def _search(
        self, shard: _Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `hashes` that match an entry, and the dictionary indices of their values.

        Runs a vectorized binary search over all slots on the entries' two leading bytes, which are aligned and
        therefore fast to gather. A linear scan then resolves the few entries with the same prefix.
        """
        directory, entries, byte_pairs, values = shard
        slots, keys = self._locate(hashes, len(directory) - 1, values.shape[1])
        pos = directory.take(slots).astype(np.int64)
        last_pos = directory[1:].take(slots).astype(np.int64) - 1
        stride = self.entry_bytes // 2
        prefixes = (keys >> (48 - self._spare_bits)).astype(np.uint16)
        for power in reversed(range(int((last_pos - pos).max() + 1).bit_length())):
            probes = np.minimum(pos + ((1 << power) - 1), last_pos) * stride
            pos += (byte_pairs[stride - 1 :].take(probes) < prefixes).astype(
                np.int64
            ) << power
        candidates = entries[np.minimum(pos, last_pos)] >> self._spare_bits
        pending = np.flatnonzero((candidates < keys) & (pos < last_pos))
        while len(pending):
            pos[pending] += 1
            candidates[pending] = entries[pos[pending]] >> self._spare_bits
            pending = pending[
                (candidates[pending] < keys[pending])
                & (pos[pending] < last_pos[pending])
            ]
        codes = candidates - keys
        hits = np.flatnonzero((pos <= last_pos) & (codes < values.shape[1]))
        return hits, codes.view(np.int64).take(hits)

    @cached_property
    def _open(self) -> Callable[[int], _Shard]:
        """Cached shard reader. Memory-mapped shards cost no memory and stay open; fetched ones are cached one at a time."""
        return lru_cache(_MAX_OPEN_SHARDS if self.files.is_mounted else 1)(self._read)

    def _read(self, shard_id: int) -> _Shard:
        """Load a shard, reading each entry as the eight-byte integer that ends at the entry's last byte."""
        buffer = self.files.map(f"{self.name}-{shard_id}")
        n_slots, n_distinct = header = np.frombuffer(buffer, np.int64, 2)
        values = np.frombuffer(
            buffer, np.int64, self.n_values * n_distinct, header.nbytes
        )
        directory = np.frombuffer(
            buffer, np.int32, n_slots + 1, header.nbytes + values.nbytes
        )
        entries_offset = header.nbytes + values.nbytes + directory.nbytes
        entries = np.ndarray(
            directory[-1],
            "<u8",
            buffer,
            entries_offset + self.entry_bytes - 8,
            (self.entry_bytes,),
        )
        byte_pairs = np.frombuffer(buffer, "<u2", offset=entries_offset)
        return _Shard(directory, entries, byte_pairs, values.reshape(self.n_values, -1))


def hash_to_shard(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    return (hashes >> 1 >> (63 - shard_bits)).view(np.int64)


def _rank_mask(n_distinct: int) -> np.uint64:
    return np.uint64((1 << n_distinct.bit_length()) - 1)
