"""Exact maximum inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is one unit of work.
A block's approximation file (VA-file) stores the grid cell of each vector. A query scans that file to bound its scores,
then reads exact vectors in descending order of upper bound until no remaining vector can enter the top k. (The upper
bound of a score is the lower bound of the distance `-score`.) Per-block results are merged by a ranking window whose
limit each task applies before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, desc, row_number

from feedmirror.llm.arrays import sizes_to_offsets
from feedmirror.llm.tasks import ship_library
from feedmirror.llm.tiles import assign_node_ids
from feedmirror.llm.vectors import is_finite, vectors_to_matrix
from feedmirror.session import materialize

_CELLS_PER_AXIS = 64
_READS_PER_ROUND = 8
_BOUNDS_PER_SCAN = 1 << 20
_NO_SCORE = -np.iinfo(np.int64).max
# No partial sum exceeds the product of the two norms. Half the range of a long leaves headroom for rounding error.
_MAX_SAFE_NORM_PRODUCT = 2.0**62
# Large enough to hold the inner product of any two vectors of doubles.
_WIDE_SCORE_BYTES = 264
_LONG_COLUMNS = ("node", "query_id", "vec_id", "score", "overflow")
_MATCH_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _LONG_COLUMNS), ("wide_score", pa.binary())]
)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return the `k` highest-scoring candidates per query row as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties are broken by the smaller `vec_id`. A query never matches
    a row with its own id or a vector of a different length, and returns all candidates if there are fewer than `k`.
    `block_values` is the approximate number of vector components per block and does not affect the result.

    Integers too large for a long may be passed as doubles. Ranking always uses the exact inner product, and `score`
    is null only where that product overflows a long.

    A row is excluded if its id or vector is null, or if its vector is empty or contains a null, NaN or infinity.
    Duplicate rows are not deduplicated. Other columns are ignored, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    queries = assign_node_ids(_filter_valid_vectors(queries))
    candidates = assign_node_ids(_filter_valid_vectors(candidates))
    n_blocks = ceil(F.sum("length") / block_values)
    grid = queries.groupBy("length").agg(n_blocks.alias("n_rows"))
    grid = materialize(
        grid.join(
            candidates.groupBy("length").agg(n_blocks.alias("n_columns")), "length"
        )
    )

    def group_by_block(
        vectors: DataFrame, partition_axis: str, replication_axis: str
    ) -> GroupedData:
        replicated = vectors.join(grid, "length").selectExpr(
            *vectors.columns,
            f"pmod(xxhash64(node), n_{partition_axis}s) AS {partition_axis}",
            f"explode(sequence(0, n_{replication_axis}s - 1)) AS {replication_axis}",
        )
        return replicated.groupBy("length", "row", "column")

    blocks = group_by_block(queries, "row", "column").cogroup(
        group_by_block(candidates, "column", "row")
    )
    schema = ", ".join(
        [*(f"{name} long" for name in _LONG_COLUMNS), "wide_score binary"]
    )
    matches = blocks.applyInArrow(
        lambda left, right: _search_block(left, right, k), schema
    )
    score_order = map(desc, ("overflow", "score", "wide_score"))
    rank = row_number().over(Window.partitionBy("node").orderBy(*score_order, "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file, where component `a` of vector `v` lies between `low[cells[v, a], a]` and `high[cells[v, a], a]`."""

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> ApproximationFile:
        """Quantize each axis into equal-frequency cells."""
        vectors = vectors.astype(float)
        sorted_values = np.sort(vectors, axis=0)
        low = sorted_values[
            np.arange(_CELLS_PER_AXIS) * len(vectors) // _CELLS_PER_AXIS
        ]
        cells = [
            np.searchsorted(edges, values, "right") - 1
            for edges, values in zip(low.T, vectors.T)
        ]
        return cls(
            np.array(cells, np.uint8).T,
            low,
            np.vstack([low[1:] - 1, sorted_values[-1]]),
        )

    @cached_property
    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The center and half-width of each vector's cell, padded to cover any rounding error."""
        low, high = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.low, self.high)
        )
        rounding_margin = (
            4
            * self.cells.shape[1]
            * np.finfo(float).eps
            * np.maximum(np.abs(low), np.abs(high))
        )
        return (low + high) / 2, (high - low) / 2 + rounding_margin

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query-vector pair."""
        with np.errstate(over="ignore", invalid="ignore"):
            queries, (centers, half_widths) = queries.astype(float), self._boxes
            estimate = queries @ centers.T
            max_error = np.abs(queries) @ half_widths.T
            lower = estimate - max_error
            upper = estimate + max_error
        is_unbounded = ~(np.isfinite(lower) & np.isfinite(upper))
        lower[is_unbounded], upper[is_unbounded] = -np.inf, np.inf
        return lower, upper


def refine_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of each query's top `k` vectors, and the total number of exact vector reads.

    Ties are broken by the lower index. Pairs with bounds of negative infinity are excluded, and unfilled slots
    have index -1. Scores are Python integers if any of them could overflow a long.
    """
    k = min(k, len(vectors))
    kth_lower_bound = np.partition(lower, -k, axis=1)[:, -k, None]
    query_idx, vector_idx = np.nonzero((upper >= kth_lower_bound) & (upper > -np.inf))
    queue = vector_idx[np.lexsort((-upper[query_idx, vector_idx], query_idx))]
    offsets = sizes_to_offsets(np.bincount(query_idx, minlength=len(queries)))
    cursor, end = offsets[:-1].copy(), offsets[1:]

    query_norms = _clipped_norms(queries)
    norms = _clipped_norms(vectors)
    may_overflow = query_norms.max(initial=0) * norms.max() >= _MAX_SAFE_NORM_PRODUCT
    no_score = np.array(-np.inf, object) if may_overflow else np.array(_NO_SCORE)
    long_queries = _to_safe_int64(queries, query_norms)
    long_vectors = _to_safe_int64(vectors, norms)

    top_k = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), no_score)
    active = np.flatnonzero(cursor < end)
    while len(active):
        positions = cursor[active, None] + np.arange(_READS_PER_ROUND)
        batch = np.where(
            positions < end[active, None], queue.take(positions, mode="clip"), -1
        )
        batch_scores = np.where(
            batch >= 0,
            np.einsum("qa,qva->qv", long_queries[active], long_vectors[batch]),
            no_score,
        )
        for row, col in np.argwhere(
            (batch >= 0)
            & (query_norms[active, None] * norms[batch] >= _MAX_SAFE_NORM_PRODUCT)
        ):
            batch_scores[row, col] = sum(
                int(a) * int(b)
                for a, b in zip(queries[active[row]], vectors[batch[row, col]])
            )
        pool = np.hstack([top_k[active], batch])
        pool_scores = np.hstack([scores[active], batch_scores])
        order = np.lexsort((pool, -pool_scores))[:, :k]
        top_k[active], scores[active] = np.take_along_axis(
            pool, order, 1
        ), np.take_along_axis(pool_scores, order, 1)
        cursor[active] = np.minimum(cursor[active] + _READS_PER_ROUND, end[active])
        active = active[cursor[active] < end[active]]
        active = active[upper[active, queue[cursor[active]]] >= scores[active, -1]]
    return top_k, scores, int((cursor - offsets[:-1]).sum())


def _clipped_norms(vectors: np.ndarray) -> np.ndarray:
    """Return norms clipped to [1, `_MAX_SAFE_NORM_PRODUCT`], so a component beyond int64 always makes a pair unsafe."""
    with np.errstate(over="ignore"):
        return np.linalg.norm(vectors.astype(float), axis=1).clip(
            1, _MAX_SAFE_NORM_PRODUCT
        )


def _to_safe_int64(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Cast vectors to int64, zeroing those too large to be part of any overflow-safe pair."""
    return np.where(norms[:, None] < _MAX_SAFE_NORM_PRODUCT, vectors, 0).astype(
        np.int64
    )


def _encode_scores(scores: np.ndarray) -> list[np.ndarray | pa.Array]:
    """Encode each score as a long `score` if it fits, or else as an `overflow` sign and bytes sortable per sign."""
    overflow = (scores > np.iinfo(np.int64).max).astype(np.int64) - (
        scores < np.iinfo(np.int64).min
    )
    is_wide = overflow != 0
    wide_scores = np.full(len(scores), None)
    for i in np.flatnonzero(is_wide):
        wide_scores[i] = scores[i].to_bytes(_WIDE_SCORE_BYTES, signed=True)
    long_scores = pa.array(np.where(is_wide, 0, scores).astype(np.int64), mask=is_wide)
    return [long_scores, overflow, pa.array(wide_scores, pa.binary())]


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    if not (len(query_block) and len(candidate_block)):
        return _MATCH_SCHEMA.empty_table()
    candidate_block = candidate_block.sort_by("vec_id")
    ids = candidate_block["vec_id"].to_numpy()
    vectors = vectors_to_matrix(candidate_block["vector"])
    va_file = ApproximationFile.of(vectors)
    match_batches = []
    for batch in query_block.to_batches(
        _BOUNDS_PER_SCAN // max(len(ids), _READS_PER_ROUND * vectors.shape[1]) + 1
    ):
        queries = vectors_to_matrix(batch["vector"])
        lower, upper = va_file.bounds(queries)
        is_self_match = batch["vec_id"].to_numpy()[:, None] == ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
        top_k, scores, _ = refine_top_k(queries, vectors, lower, upper, k)
        query_idx, rank_idx = np.nonzero(top_k >= 0)
        query_keys = batch.select(["node", "vec_id"]).take(query_idx)
        columns = [
            *query_keys.columns,
            ids[top_k[query_idx, rank_idx]],
            *_encode_scores(scores[query_idx, rank_idx]),
        ]
        match_batches.append(pa.record_batch(columns, _MATCH_SCHEMA))
    return pa.Table.from_batches(match_batches, _MATCH_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "double"
        if dict(vectors.dtypes)["vector"] in ("array<float>", "array<double>")
        else "long"
    )
    typed = vectors.selectExpr(
        "bigint(vec_id)",
        f"CAST(vector AS array<{element_type}>)",
        "size(vector) AS length",
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("vector").cast("array<double>"))
    )
