"""Find near-duplicate embeddings using learned binary codes.

Identical vectors are deduplicated, and each distinct vector is encoded (`binary_codes.py`). The hash tables are
searched using only the codes: within a bucket, codes within the Hamming radius of each other form a *neighbourhood*.
Only vectors in a neighbourhood are then fetched and compared by exact cosine similarity in bounded tiles (`tiles.py`).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    expr,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from feedmirror.llm import tiles
from feedmirror.llm.arrays import (
    bounded_slices,
    hash_columns,
    merge_components,
    concat_ranges,
    find_runs,
)
from feedmirror.llm.binary_codes import (
    COMPARED_BYTES,
    Quantiser,
    hamming_distances,
    table_keys,
    normalize_rows,
)
from feedmirror.llm.tasks import ship_library
from feedmirror.llm.vectors import is_finite, vectors_to_matrix
from feedmirror.operators.joins import look_up
from feedmirror.session import materialize

_VECTORS_PER_CELL = 512
_ENTRIES_PER_SLOT = 50_000
_PAIRS_PER_BATCH = 1 << 19


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 4096,
    key_bytes: int = 2,
    crowd: int = 512,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` values have a cosine similarity of at least `threshold`.

    Returns per row: `vec_id`, `n_links` (number of directly linked rows), `component_id` (the smallest ID in its
    connected component) and `kept` (whether that is its own ID). No link is below the threshold. A pair at the
    threshold is found with probability roughly `recall`, and more similar pairs with higher probability. Codes are
    learned from at most `sample_size` distinct vectors, and every vector is indexed. Skewed buckets with more than
    `crowd` codes are split, which does not affect the result. With tens of millions of vectors per label, setting
    `key_bytes` to 4 keeps buckets small at the cost of longer codes.

    Rows with a null label are never linked, nor are vectors that are null, empty, zero or contain a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and a null
    `vec_id` sorts last. Other columns are ignored, and empty input produces empty output.
    """
    ship_library(embeddings.sparkSession)
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", when(is_valid, vector).alias("embedding")
    )
    dedup_aggs = [F.min("vec_id").alias("first_id"), F.count("*").alias("copies")]
    vectors = tiles.assign_node_ids(
        rows.dropna(subset="embedding").groupBy("label", "embedding").agg(*dedup_aggs)
    )

    links = vectors.selectExpr("node", "0L AS n_links", "node AS root").limit(0)
    for dim, count in vectors.groupBy(F.size("embedding")).count().collect():
        if count > 1:
            dim_vectors = vectors.filter(F.size("embedding") == dim)
            fit = partial(
                Quantiser.fit, threshold=threshold, recall=recall, key_bytes=key_bytes
            )
            quantiser = _fit_on_sample(dim_vectors, sample_size, fit)
            links = links.union(
                _NeighbourSearch(quantiser, threshold, crowd)
                .links(dim_vectors, count)
                .select(*links.columns)
            )

    # Use a 128-bit digest as the join key to avoid shuffling the vectors a second time.
    digest_cols = {
        f"digest_{seed}": xxhash64(lit(seed), "label", "embedding") for seed in range(2)
    }
    duplicate_classes = tiles.assign_duplicate_classes(
        vectors.withColumns(digest_cols), links
    )
    return look_up(
        rows.withColumns(digest_cols), duplicate_classes, list(digest_cols), "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, vec_id) AS component_id",
        "vec_id <=> coalesce(class_id, vec_id) AS kept",
    )


def _fit_on_sample(
    vectors: DataFrame, size: int, fit: Callable[[np.ndarray], Quantiser]
) -> Quantiser:
    """Run `fit` on the executor that holds the sample, so that only the small model is collected to the driver."""

    def fit_and_serialize(rows):
        return pa.table(
            {
                "quantiser": [
                    pickle.dumps(
                        fit(vectors_to_matrix(rows.sort_by("draw")["embedding"]))
                    )
                ]
            }
        )

    sample = (
        vectors.select("embedding", xxhash64("embedding").alias("draw"))
        .orderBy("draw")
        .limit(size)
    )
    return pickle.loads(
        sample.groupBy()
        .applyInArrow(fit_and_serialize, "quantiser binary")
        .collect()[0]
        .quantiser
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    quantiser: Quantiser
    threshold: float
    crowd: int

    def links(self, vectors: DataFrame, count: int) -> DataFrame:
        labelled = vectors.select(
            "node", "copies", xxhash64("label").alias("label"), "embedding"
        )
        schema = labelled.withColumn("code", lit(b"")).schema
        encoded = materialize(
            labelled.mapInArrow(lambda batches: map(self._with_codes, batches), schema)
        )
        members = self._neighbourhoods(encoded, count).withColumn(
            "load", lit(1 / _VECTORS_PER_CELL)
        )
        return tiles.link_within_tiles(
            tiles.assign_tiles(tiles.group_candidate_nodes(members)).join(
                encoded, "node"
            ),
            self._rerank,
        )

    def _with_codes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = self.quantiser.encode(vectors_to_matrix(batch["embedding"]))
        return batch.append_column("code", pa.array([code.tobytes() for code in codes]))

    def _neighbourhoods(self, encoded: DataFrame, count: int) -> DataFrame:
        """Search all hash tables. Skewed buckets are split into parts, and each pair of parts becomes a new bucket."""
        n_tables = self.quantiser.n_tables
        key_bytes = self.quantiser.key_bytes
        exploded = encoded.withColumn("table", explode(lit(list(range(n_tables)))))
        key = substring("code", col("table") * key_bytes + 1, key_bytes)
        prefix = substring("code", 1, COMPARED_BYTES)
        entries = exploded.select(
            "node",
            prefix.alias("code"),
            xxhash64("label", "table", key).alias("bucket"),
        )
        skewed_buckets = (
            entries.groupBy("bucket")
            .agg(ceil(F.count("*") / self.crowd).alias("n_parts"))
            .filter("n_parts > 1")
        )
        with_part_counts = look_up(
            entries, materialize(skewed_buckets), ["bucket"], "left"
        ).fillna({"n_parts": 1})
        salted = with_part_counts.selectExpr(
            "*",
            "pmod(xxhash64(node), n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS other",
        ).withColumn(
            "bucket",
            expr("xxhash64(bucket, least(part, other), greatest(part, other))"),
        )
        grouped = salted.withColumn(
            "slot", pmod("bucket", count * n_tables // _ENTRIES_PER_SLOT + 1)
        ).groupBy("slot")
        return materialize(
            grouped.applyInArrow(
                lambda rows: self._search_buckets(rows), "node long, bucket long"
            )
        )

    def _search_buckets(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bucket", "ascending"), ("node", "ascending")])
        node, bucket, part, other_part = (
            rows[name].to_numpy() for name in ("node", "bucket", "part", "other")
        )
        codes = _extract_codes(rows)
        roots = np.arange(len(rows))
        for left, right in _pairs_within_runs(bucket):
            is_neighbour = (part[left] == other_part[right]) & (
                hamming_distances(codes, left, right) <= self.quantiser.radius
            )
            roots = merge_components(roots, left[is_neighbour], right[is_neighbour])
        members = pa.table(
            {"node": node, "bucket": hash_columns([bucket, node[roots]]).view(np.int64)}
        )
        return members.filter(np.bincount(roots)[roots] > 1)

    def _rerank(self, rows: pa.Table, pair_mask: np.ndarray) -> tiles.Pairs:
        codes = _extract_codes(rows)
        unit_vectors = normalize_rows(vectors_to_matrix(rows["embedding"]))
        left, right = np.nonzero(
            pair_mask
            & tiles.key_collision_matrix(table_keys(codes, self.quantiser.key_bytes))
        )
        is_neighbour = hamming_distances(codes, left, right) <= self.quantiser.radius
        is_link = is_neighbour & (
            (unit_vectors @ unit_vectors.T)[left, right] >= self.threshold
        )
        return left[is_link], right[is_link]


def _extract_codes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["code"].to_numpy()), np.uint8).reshape(
        len(rows), -1
    )


def _pairs_within_runs(values: np.ndarray) -> Iterator[tiles.Pairs]:
    """Yield all index pairs within each run of equal values, in bounded batches."""
    starts, sizes = find_runs(values)
    indices = np.arange(len(values))
    pair_counts = np.repeat(starts + sizes, sizes) - indices - 1
    for batch in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(indices[batch], pair_counts[batch]), concat_ranges(
            indices[batch] + 1, pair_counts[batch]
        )
