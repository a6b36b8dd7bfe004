"""Remove substrings that already occur in an earlier document, using suffix arrays built column by column.

A *window* is a substring of the minimum length that counts as a duplicate. A single suffix array over the corpus would
need one full pass over the data per byte of the longest document. The corpus is therefore first split into short
*fragments* that can be indexed independently without missing a match:

1. Every window has a *seed*, its substring with the smallest hash (a minimizer). Equal windows have equal seeds, and
   consecutive windows with the same seed form a fragment.
2. Seeds are counted. A fragment with a unique seed cannot match anything. A fragment with a hot seed (`_CROWDED`) is
   split into single windows that act as their own seeds, so that a common phrase does not skew one task.
3. The remaining fragments are shuffled by seed and deduplicated, keeping the smallest `doc_id`. Those that match
   another fragment beyond their seed are indexed (`bwt.py`). Suffixes that share a whole window are adjacent in the
   index, which identifies the first document containing each window.
4. The results are shuffled back to the documents.

Documents are hash-partitioned into blocks once, and the three stages that read them reuse that shuffle. A block's
requests to one task are packed into a single binary payload, and the responses come back in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feedmirror.llm import bwt
from feedmirror.llm.arrays import (
    GOLDEN,
    bounded_slices,
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
)
from feedmirror.llm.tasks import SharedFiles, ship_library
from feedmirror.llm.texts import select_id_and_text, estimate_text_bytes
from feedmirror.operators.groups import collapse_copies, expand_copies
from feedmirror.session import materialize, create_scratch_folder

_WINDOWS_PER_FRAGMENT = 32
_WORD_BYTES = 8
_SCAN_BYTES = 1 << 15
_FRAGMENTS_PER_INDEX = 4096
_MAX_DOC_ID = np.iinfo(np.int64).max

_SINGLE, _SHARED, _CROWDED = range(3)
_SEED_COUNT_DTYPE = np.dtype([("seed", "<u4"), ("count", "u1")])
_PAYLOAD_SCHEMA = "block int, bucket int, parcel binary"
_RESULT_SCHEMA = "doc_id long, copies long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    crowd: int = 4096,
) -> DataFrame:
    """Remove each byte covered by a `min_length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (UTF-8 byte offsets, end
    exclusive) and the `kept` bytes, which may start or end inside a character. Substrings are matched against the
    original input and never cross document boundaries. `block_bytes` and `crowd` (the hot-key threshold) only affect
    how the work is distributed, not the result.

    A null text is treated as empty, and a text shorter than `min_length` is unchanged. Long texts are not truncated.
    Rows with the same `doc_id` are not deduplicated against each other, and a null `doc_id` sorts last. Other columns
    are ignored, and empty input gives empty output.
    """
    max_window = bwt.MAX_STRING_LENGTH - _WINDOWS_PER_FRAGMENT + 1
    if not _WORD_BYTES <= min_length <= max_window:
        raise ValueError(f"min_length must be between {_WORD_BYTES} and {max_window}")
    texts = select_id_and_text(documents)
    if texts.groupBy("doc_id").count().filter(col("count") > crowd).isEmpty():
        return _deduplicate_texts(
            texts.selectExpr("*", "1L AS copies"), min_length, block_bytes, crowd
        ).drop("copies")
    # Rows with the same id and text would all hash to one block, so collapse them first to avoid skew.
    deduplicated = _deduplicate_texts(
        collapse_copies(texts), min_length, block_bytes, crowd
    )
    return expand_copies(materialize(deduplicated)).drop("copy_no")


def _deduplicate_texts(
    texts: DataFrame, min_length: int, block_bytes: int, crowd: int
) -> DataFrame:
    spark = texts.sparkSession
    ship_library(spark)
    n_blocks = max(
        math.ceil(estimate_text_bytes(texts) / block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    stages = _DedupStages(
        min_length,
        n_blocks,
        crowd,
        SharedFiles(create_scratch_folder(spark, "suffixes")),
    )

    def group_by_block():
        block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
        return texts.withColumn("block", block).groupBy("block")

    seeds = group_by_block().applyInArrow(
        lambda rows: stages.send_seeds(rows), _PAYLOAD_SCHEMA
    )
    kinds = seeds.groupBy("bucket").applyInArrow(
        lambda payloads: stages.classify_seeds(payloads), _PAYLOAD_SCHEMA
    )
    with_kinds = group_by_block().cogroup(kinds.groupBy("block"))
    fragments = with_kinds.applyInArrow(
        lambda rows, responses: stages.send_fragments(rows, responses), _PAYLOAD_SCHEMA
    )
    matches = fragments.groupBy("bucket").applyInArrow(
        lambda payloads: stages.match_fragments(payloads), _PAYLOAD_SCHEMA
    )
    combined = kinds.withColumn("is_match", lit(False)).union(
        matches.withColumn("is_match", lit(True))
    )
    return (
        group_by_block()
        .cogroup(combined.groupBy("block"))
        .applyInArrow(
            lambda rows, responses: stages.cut(rows, responses), _RESULT_SCHEMA
        )
    )


class _Fragments(NamedTuple):
    """Runs of `n_windows` consecutive windows at offset `start` in the block. `lead` bytes precede the seed."""

    start: np.ndarray
    n_windows: np.ndarray
    seed: np.ndarray
    doc_id: np.ndarray
    lead: np.ndarray

    def take(self, selection: np.ndarray) -> _Fragments:
        return _Fragments(*(column[selection] for column in self))

    def followed_by(self, other: _Fragments) -> _Fragments:
        return _Fragments(*map(np.concatenate, zip(self, other)))


class _FragmentRequests(NamedTuple):
    """The distinct fragments `sent` by a block for matching, sorted by seed, each with its smallest `doc_id`.

    `place` maps each fragment in `asked` to the index of its request and response. Fragments in `later` are already
    known to duplicate an earlier document.
    """

    sent: _Fragments
    asked: _Fragments
    place: np.ndarray
    later: _Fragments


class _TextBlock:
    """Documents concatenated into one byte string, in an order that is deterministic across stages and retries."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.content, self.sizes = _unpack_records(self.rows["text"], np.uint8)
        self.offsets = sizes_to_offsets(self.sizes)
        self.window = window
        self.width = _fragment_width(window)
        self.seed_length = 2 * window - self.width
        padded = np.concatenate([self.content, np.zeros(_WORD_BYTES, np.uint8)])
        self._words = np.ndarray(len(self.content), "<u8", padded, strides=(1,))

    def fragments(self) -> _Fragments:
        """Group all windows that lie within a single document into fragments, sorted by their seeds' high bits."""
        n_windows = len(self.content) - self.window + 1
        scans = [
            self._scan(first, min(first + _SCAN_BYTES, n_windows))
            for first in range(0, n_windows, _SCAN_BYTES)
        ]
        start, count, seed_pos = np.hstack([np.empty((3, 0), np.int64), *scans])
        row = np.searchsorted(self.offsets, seed_pos, "right") - 1
        end = np.minimum(start + count, self.offsets[row + 1] - self.window + 1)
        start = np.maximum(start, self.offsets[row])
        doc_ids = self.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        lead = (seed_pos - start).astype(np.uint8)
        fragments = _Fragments(
            start,
            end - start,
            self._hashes(seed_pos, self.seed_length),
            doc_ids[row],
            lead,
        )
        valid_idx = np.flatnonzero(end > start)
        return fragments.take(
            valid_idx[_argsort_by_high_bits(fragments.seed[valid_idx])]
        )

    def questions(self, seed_kinds: np.ndarray) -> _FragmentRequests:
        fragments = self.fragments()
        kind = np.repeat(seed_kinds, find_runs(fragments.seed)[1])
        hot_fragments, hot_duplicates = self._first_holders(
            fragments.take(kind == _CROWDED)
        )
        start = concat_ranges(hot_fragments.start, hot_fragments.n_windows)
        doc_id = np.repeat(hot_fragments.doc_id, hot_fragments.n_windows)
        lead = np.zeros(len(start), np.uint8)
        windows = _Fragments(
            start, np.ones_like(start), self._hashes(start, self.window), doc_id, lead
        )
        shared = fragments.take(np.flatnonzero(kind == _SHARED)).followed_by(windows)
        shared = shared.take(_argsort_by_high_bits(shared.seed))
        unique_idx, inverse, first_doc = _deduplicate_strings(
            self.symbols(shared), shared.doc_id
        )
        is_first = shared.doc_id == first_doc[inverse]
        requests = shared.take(unique_idx)._replace(doc_id=first_doc)
        duplicates = shared.take(~is_first)
        return _FragmentRequests(
            requests,
            shared.take(is_first),
            inverse[is_first],
            duplicates.followed_by(hot_duplicates),
        )

    def symbols(self, fragments: _Fragments) -> np.ndarray:
        """Encode fragments as input for the index. UTF-8 never uses byte 255, so adding one frees 0 for padding."""
        shifted = np.concatenate([np.zeros(self.width, np.uint8), self.content + 1])
        lengths = fragments.n_windows + self.window - 1
        length_masks = np.tri(self.width + 1, self.width, -1, np.uint8)[:, ::-1].copy()
        return (
            sliding_window_view(shifted, self.width)[fragments.start + lengths]
            * length_masks[lengths]
        )

    def _first_holders(self, fragments: _Fragments) -> tuple[_Fragments, _Fragments]:
        _, inverse, first_doc = _deduplicate_strings(
            self.symbols(fragments), fragments.doc_id
        )
        is_first = fragments.doc_id == first_doc[inverse]
        return fragments.take(is_first), fragments.take(~is_first)

    def _scan(self, first: int, last: int) -> np.ndarray:
        """Return the start, window count and seed position of the fragments covering windows `first` to `last`."""
        n_candidates = self.window - self.seed_length + 1
        hashes = np.zeros(last - first + n_candidates - 1, np.uint64)
        for shift in _word_offsets(self.seed_length):
            hashes += self._words[first + shift : first + shift + len(hashes)]
            hashes *= GOLDEN
        hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        start, count = find_runs(hashes)
        return np.array(
            [
                first + start,
                count,
                first + hashes[start].astype(np.uint32).astype(np.int64),
            ]
        )

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return hash_columns(
            self._words[starts + shift] for shift in _word_offsets(length)
        )


@dataclass(frozen=True)
class _DedupStages:
    window: int
    n_buckets: int
    crowd: int
    scratch: SharedFiles

    @property
    def _question(self) -> np.dtype:
        width = _fragment_width(self.window)
        return np.dtype(
            [
                ("seed", "<u4"),
                ("lead", "u1"),
                ("doc_id", "<i8"),
                ("symbols", "u1", width),
            ]
        )

    def send_seeds(self, rows: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.window)
        seeds = block.fragments().seed
        starts, sizes = find_runs(seeds)
        counts = np.rec.fromarrays(
            [seeds[starts], np.minimum(sizes, np.iinfo(np.uint8).max)],
            _SEED_COUNT_DTYPE,
        )
        return self._send(block, seeds[starts], counts)

    def classify_seeds(self, payloads: pa.Table) -> pa.Table:
        """Classify seeds by frequency, keyed by a short hash. A collision only causes unnecessary indexing work."""
        counts, sizes = _unpack_records(payloads["parcel"], _SEED_COUNT_DTYPE)
        seed_idx = np.unique(counts["seed"], return_inverse=True)[1]
        # Counts saturate at the uint8 maximum, so treat that value as unbounded.
        upper_bound = np.where(
            counts["count"] == np.iinfo(np.uint8).max, np.inf, counts["count"]
        )
        total = np.bincount(seed_idx, upper_bound)[seed_idx]
        seed_kinds = np.select(
            [total == 1, total <= self.crowd], [_SINGLE, _SHARED], _CROWDED
        )
        return _build_responses(payloads, seed_kinds.astype(np.uint8), sizes)

    def send_fragments(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.window)
        sent = block.questions(_unpack_in_request_order(responses, np.uint8)).sent
        requests = np.rec.fromarrays(
            [sent.seed, sent.lead, sent.doc_id, block.symbols(sent)], self._question
        )
        return self._send(block, sent.seed, requests)

    def match_fragments(self, payloads: pa.Table) -> pa.Table:
        """Return a bitmask per fragment marking the windows that occur in an earlier document, last window first."""
        requests, sizes = _unpack_records(payloads["parcel"], self._question)
        unique_idx, inverse, doc_ids = _deduplicate_strings(
            requests["symbols"], requests["doc_id"]
        )
        symbols = requests["symbols"][unique_idx]
        lengths = np.count_nonzero(symbols, axis=1)
        is_duplicate = np.zeros((len(unique_idx), _WINDOWS_PER_FRAGMENT), bool)
        candidates = self._with_rivals(symbols, lengths, requests["lead"][unique_idx])
        for batch, width in _batch_fragments(
            requests["seed"][unique_idx[candidates]], lengths[candidates]
        ):
            batch_idx = candidates[batch]
            first_doc = self._first_documents(
                symbols[batch_idx, -width:], doc_ids[batch_idx]
            )
            is_duplicate[batch_idx, : len(first_doc)] = (
                first_doc < doc_ids[batch_idx]
            ).T
        is_window = np.arange(_WINDOWS_PER_FRAGMENT) <= lengths[:, None] - self.window
        match_mask, full_mask = (
            np.packbits(bits).view(np.uint32)[inverse]
            for bits in (is_duplicate, is_window)
        )
        return _build_responses(
            payloads,
            np.where(requests["doc_id"] == doc_ids[inverse], match_mask, full_mask),
            sizes,
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows, self.window)
        seed_kinds = _unpack_in_request_order(
            responses.filter(pc.invert(responses["is_match"])), np.uint8
        )
        _, requested, response_idx, duplicates = block.questions(seed_kinds)
        bits = _unpack_in_request_order(
            responses.filter(responses["is_match"]), np.uint32
        )[response_idx]
        fragment, from_last = np.divmod(
            np.flatnonzero(np.unpackbits(bits.view(np.uint8))), _WINDOWS_PER_FRAGMENT
        )
        is_duplicate = np.zeros(len(block.content), bool)
        is_duplicate[
            (requested.start + requested.n_windows - 1)[fragment] - from_last
        ] = True
        is_duplicate[concat_ranges(duplicates.start, duplicates.n_windows)] = True
        return _remove_duplicate_windows(block, is_duplicate)

    def _with_rivals(
        self, symbols: np.ndarray, lengths: np.ndarray, seed_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the distinct fragments that may share a window with another fragment.

        In a large corpus many seeds recur by chance. At least half of a window's remaining bytes lie on one side of
        its seed, so fragments that share a window must also match over that many flanking bytes on that side.
        """
        count, width = symbols.shape
        seed_length = 2 * self.window - width
        flank = (width - self.window + 1) // 2
        words = np.ndarray(symbols.size - _WORD_BYTES + 1, "<u8", symbols, strides=(1,))
        seed_pos = np.arange(1, count + 1) * width - lengths + seed_offsets
        is_candidate = np.zeros(count, bool)
        for available, start in (
            (seed_offsets, seed_pos - flank),
            (lengths - seed_offsets - seed_length, seed_pos),
        ):
            eligible = np.flatnonzero(available >= flank)
            hashes = hash_columns(
                words[start[eligible] + shift]
                for shift in _word_offsets(seed_length + flank)
            )
            _, inverse, hash_counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_candidate[eligible[hash_counts[inverse] > 1]] = True
        return np.flatnonzero(is_candidate)

    def _first_documents(self, symbols: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the smallest `doc_id` containing each window of each fragment, as a (windows, fragments) matrix."""
        index = bwt.build_index(symbols, self.scratch)
        interval = np.cumsum(index.lcp < self.window, dtype=np.int32)
        rank = index.rank[self.window :]
        interval_of_window = np.where(rank >= 0, interval[rank], 0)
        first_in_interval = np.full(interval[-1] + 1, _MAX_DOC_ID)
        np.minimum.at(
            first_in_interval, interval_of_window.ravel(), np.tile(doc_ids, len(rank))
        )
        first_in_interval[0] = _MAX_DOC_ID
        return first_in_interval[interval_of_window]

    def _send(
        self, block: _TextBlock, sorted_seeds: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        buckets = ((sorted_seeds >> 32) * self.n_buckets >> 32).astype(np.int32)
        starts, sizes = find_runs(buckets)
        block_ids = np.full(len(starts), block.number, np.int32)
        return pa.table(
            {
                "block": block_ids,
                "bucket": buckets[starts],
                "parcel": _pack_records(records, sizes),
            }
        )


def _batch_fragments(
    seeds: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield batches of fragment indices with their maximum fragment length, which is the number of indexing rounds.

    Fragments with the same seed stay in one batch, and seeds are grouped by the length of their longest fragment.
    """
    _, seed_idx, seed_sizes = np.unique(seeds, return_inverse=True, return_counts=True)
    max_lengths = np.zeros(len(seed_sizes), np.int64)
    np.maximum.at(max_lengths, seed_idx, lengths)
    by_length = np.argsort(max_lengths, kind="stable")
    order = np.lexsort((seed_idx, max_lengths[seed_idx]))
    offsets = sizes_to_offsets(seed_sizes[by_length])
    for batch in bounded_slices(seed_sizes[by_length], _FRAGMENTS_PER_INDEX):
        yield order[offsets[batch.start] : offsets[batch.stop]], max_lengths[
            by_length[batch.stop - 1]
        ]


def _remove_duplicate_windows(block: _TextBlock, is_duplicate: np.ndarray) -> pa.Table:
    """Build a block's result rows from a mask of the byte offsets at which a duplicate window starts."""
    run_start, run_end = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    end = run_end + block.window - 1
    row = np.searchsorted(block.offsets, run_start, "right") - 1
    is_span_start = np.ones(len(run_start), bool)
    is_span_start[1:] = (run_start[1:] > end[:-1]) | (row[1:] != row[:-1])
    start = run_start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    row = row[is_span_start]

    n_spans = np.bincount(row, minlength=len(block.sizes))
    spans = pa.StructArray.from_arrays(
        [start - block.offsets[row], end - block.offsets[row]], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(block.content)
    )
    is_kept = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "copies": block.rows["copies"],
            "n_bytes": block.sizes,
            "spans": pa.ListArray.from_arrays(sizes_to_offsets(n_spans), spans),
            "kept": _pack_records(
                block.content[is_kept], block.sizes - segment_sums(end - start, n_spans)
            ),
        }
    )


def _fragment_width(window: int) -> int:
    return window + min(_WINDOWS_PER_FRAGMENT - 1, window - _WORD_BYTES)


def _argsort_by_high_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort by the high 32 bits. Sorting with the index packed in is much faster than `argsort`."""
    return (
        np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)).view(
            np.int64
        )
        & 0xFFFFFFFF
    )


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the machine words needed to cover `length` bytes."""
    return [*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES]


def _deduplicate_strings(
    symbols: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first row of each distinct string, the inverse indices, and each string's smallest `doc_id`."""
    strings = _pack_records(symbols.ravel(), np.full(len(symbols), symbols.shape[1]))
    inverse = strings.dictionary_encode().indices.to_numpy()
    first_rows = find_runs(np.maximum.accumulate(inverse))[0]
    first_doc = np.full(len(first_rows), _MAX_DOC_ID)
    np.minimum.at(first_doc, inverse, doc_ids)
    return first_rows, inverse, first_doc


def _pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive groups of records, with the given `sizes`, into one binary value each."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _unpack_records(
    values: pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of records and the record count of each value."""
    combined = pa.concat_arrays([pa.array([], values.type), *values.chunks])
    sizes = (
        pc.binary_length(combined).to_numpy().astype(np.int64)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(combined.buffers()[2], dtype, sizes.sum()), sizes


def _build_responses(
    payloads: pa.Table, results: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": payloads["block"],
            "bucket": payloads["bucket"],
            "parcel": _pack_records(results, sizes),
        }
    )


def _unpack_in_request_order(
    responses: pa.Table, dtype: np.typing.DTypeLike
) -> np.ndarray:
    return _unpack_records(responses.sort_by("bucket")["parcel"], dtype)[0]
