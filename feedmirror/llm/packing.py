"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Spark tokenises the documents and counts their chunks by length. That histogram has at most one entry per possible
length, so a single bin-packing plan covers the whole corpus (`bin_packing.py`) and partition boundaries add no
padding. The n-th chunk of each length is then assigned to the plan's n-th slot for that length.
"""

import zlib
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from feedmirror.llm.arrays import sizes_to_offsets, concat_ranges
from feedmirror.llm.bin_packing import BinGroup, plan_bins
from feedmirror.llm.tasks import map_text_blocks, repartition_if_small
from feedmirror.llm.texts import select_id_and_text
from feedmirror.llm.tiles import assign_node_ids
from feedmirror.llm.tokens import worker_encoder

_BLOCK_BYTES = 2 << 20
# Per-row overhead of a chunk on top of its token ids, measured in tokens.
_TOKENS_PER_ROW = 16
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into chunks of `capacity` ids. The last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length`, `ids_crc32` and, if `with_ids` is set, `ids`
    as little-endian uint32 values. `tokenizer_file` is a `tokenizers` JSON file and is only read on the driver.

    A null or empty text yields one chunk containing only `end_id`, and long texts are not truncated. Duplicate rows
    are each chunked, a null `doc_id` is preserved, other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    chunk_fn = partial(
        _chunk_block,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        capacity,
        end_id,
        with_ids,
    )
    schema = f"{_CHUNK_SCHEMA}, ids binary" if with_ids else _CHUNK_SCHEMA
    return map_text_blocks(
        repartition_if_small(select_id_and_text(documents)),
        chunk_fn,
        schema,
        _BLOCK_BYTES,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, tokens_per_task: int = 2_000_000
) -> DataFrame:
    """Assign each row of `chunk_documents` a zero-based `sequence_id` and an `offset` within that sequence.

    Each sequence is filled contiguously from offset 0. No task handles much more than `tokens_per_task` tokens of one
    chunk length, even if all rows are duplicates.
    """
    keyed_chunks = assign_node_ids(chunks)
    histogram = dict(keyed_chunks.groupBy("length").count().collect())
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    # Safe to broadcast: the plan's size depends only on the capacity.
    placements = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_placements(plan_bins(histogram, capacity))
        )
    )
    joined = _rank_within_length(keyed_chunks, tokens_per_task).join(
        placements, "length"
    )
    return joined.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        *chunks.columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and the `offsets` and `doc_ids` of its chunks."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def _chunk_block(
    definition: str, capacity: int, end_id: int, with_ids: bool, block: pa.RecordBatch
) -> pa.RecordBatch:
    ids, token_counts = worker_encoder(definition).encode(block["text"])
    token_bytes = (
        np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4").tobytes()
    )
    n_chunks = token_counts // capacity + 1
    row_idx = np.repeat(np.arange(len(block)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    length = np.minimum(token_counts[row_idx] + 1 - chunk_idx * capacity, capacity)
    chunk_bytes = [
        token_bytes[start:end]
        for start, end in pairwise((4 * sizes_to_offsets(length)).tolist())
    ]
    chunks = pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": length,
            "ids_crc32": list(map(zlib.crc32, chunk_bytes)),
        }
    )
    return chunks.append_column("ids", pa.array(chunk_bytes)) if with_ids else chunks


def _rank_within_length(chunks: DataFrame, tokens_per_task: int) -> DataFrame:
    """Add a zero-based `rank` within each chunk length. Frequent lengths are salted to spread them across tasks."""
    load = F.sum(col("length") + _TOKENS_PER_ROW)
    salt_counts = chunks.groupBy("length").agg(
        ceil(load / tokens_per_task).alias("n_parts")
    )
    salt = pmod(xxhash64("node"), "n_parts")
    salted = chunks.join(broadcast(salt_counts), "length").withColumn("part", salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    offsets = salted.groupBy("length", "part").count().withColumn("before", rank_offset)
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    )
    return salted.join(offsets, ["length", "part"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _build_placements(plan: list[BinGroup]) -> pa.Table:
    """Build a lookup table from chunk length and rank range to sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, n in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n * count,
                    n,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n * count
            offset += n * length
        sequence_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )
