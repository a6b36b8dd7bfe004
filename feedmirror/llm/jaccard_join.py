"""Find near-duplicate documents by Jaccard similarity of word shingles and keep one per duplicate class.

Exact duplicates are collapsed first. Texts that match in a band of their MinHash signatures become candidates. Within
each tile (`tiles.py`), candidates are pruned by their posterior probability of reaching the threshold (`minhash.py`).
Only then is the text shuffled to the tile to verify the remaining pairs on their full shingle sets. There are no false
positives, and the false negative rate for a pair exactly at the threshold is about 1 in 100,000.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from feedmirror.llm import tiles
from feedmirror.llm.arrays import hash_columns, run_slices, find_runs
from feedmirror.llm.minhash import N_HASHES, Shingles, prune_candidate_pairs
from feedmirror.llm.tasks import map_text_blocks, repartition_if_small
from feedmirror.llm.texts import (
    deduplicate_by_digest,
    select_id_and_text,
    text_digest,
    sanitize_text,
)
from feedmirror.operators.joins import look_up, prefilter_by_keys

_BLOCK_BYTES = 1 << 20
_TEXTS_PER_CELL = 512
_BYTES_PER_CELL = 2 << 20
_SHINGLES_PER_PRODUCT = 4096
_SIGNATURE_SCHEMA = "doc_id long, digest binary, n_bytes int, signature binary"


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of `n_words`-word shingles have a Jaccard similarity of at least `threshold`.

    A candidate pair is pruned once its probability of reaching the threshold falls below `tolerance`. LSH uses the
    longest bands that miss a pair at the threshold with a probability of at most `band_miss_rate`.

    Null text is treated as empty. A text with fewer than `n_words` words, including an empty one, matches only texts
    with the same words. Long texts are not truncated. Repeated rows are ordinary duplicates, but sharing a `doc_id`
    alone does not make rows duplicates. A null `doc_id` sorts last. Other columns do not affect matching, and empty
    input produces empty output.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_miss_rate: float = 1e-5

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` (minimum id in its connected component) and `n_links` (direct matches)."""
        texts = self._distinct_texts(documents)
        links = self._links(
            tiles.assign_tiles(self._candidates(texts)), texts, documents
        )
        classes = tiles.assign_duplicate_classes(texts, links)
        doc_digests = select_id_and_text(documents).select("doc_id", text_digest())
        return look_up(doc_digests, classes, ["digest"]).select(
            "doc_id", "class_id", "n_links"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return one row per duplicate class, keeping the lowest `doc_id` and all input columns.

        Link counts are not needed here, so large groups of near duplicates are first connected through a few hub
        nodes. Their members are then compared only with texts outside their component.
        """
        texts = self._distinct_texts(documents)
        candidates, link_dfs = self._candidates(texts), []
        if not candidates.filter("size(hubs) > 0").isEmpty():
            link_dfs.append(
                self._links(tiles.assign_hub_tiles(candidates), texts, documents)
            )
            candidates = tiles.with_known_components(candidates, link_dfs[0])
        link_dfs.append(self._links(tiles.assign_tiles(candidates), texts, documents))

        canonical_digest = F.min(struct(isnull("first_id"), "first_id", "digest"))[
            "digest"
        ].alias("digest")
        representatives = (
            tiles.assign_duplicate_classes(texts, reduce(DataFrame.union, link_dfs))
            .groupBy("component")
            .agg(canonical_digest)
        )
        rows = documents.select(text_digest(), struct("*").alias("row"))
        distinct_rows = deduplicate_by_digest(
            rows, "digest", asc_nulls_last("row.doc_id")
        )
        return distinct_rows.join(representatives, "digest", "left_semi").select(
            "row.*"
        )

    @cached_property
    def band_length(self) -> int:
        def miss_rate(length: int) -> float:
            return (1 - self.threshold**length) ** (N_HASHES // length)

        return max(
            (n for n in range(1, N_HASHES + 1) if miss_rate(n) <= self.band_miss_rate),
            default=1,
        )

    def _distinct_texts(self, documents: DataFrame) -> DataFrame:
        texts = repartition_if_small(select_id_and_text(documents)).select(
            "*", text_digest(), octet_length("text").alias("n_bytes")
        )
        signatures = map_text_blocks(texts, self._sign, _SIGNATURE_SCHEMA, _BLOCK_BYTES)
        agg_exprs = [F.min("doc_id").alias("first_id"), count("*").alias("copies")]
        return tiles.assign_node_ids(
            signatures.groupBy("digest", "n_bytes", "signature").agg(*agg_exprs)
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        band_length = self.band_length
        bands = texts.withColumn(
            "start",
            explode(lit(list(range(1, N_HASHES - band_length + 2, band_length)))),
        )
        load = greatest(
            lit(1 / _TEXTS_PER_CELL), least(lit(1.0), col("n_bytes") / _BYTES_PER_CELL)
        )
        bucket = xxhash64("start", substring("signature", col("start"), band_length))
        return tiles.group_candidate_nodes(
            bands.select("node", bucket.alias("bucket"), load.alias("load"))
        )

    def _links(
        self, tile_assignments: DataFrame, texts: DataFrame, documents: DataFrame
    ) -> DataFrame:
        pruned = tiles.link_within_tiles(
            tile_assignments.join(texts, "node"), self._likely_pairs
        )
        candidates = pruned.select(*tile_assignments.columns).join(texts, "node")
        contents = prefilter_by_keys(
            documents.select(text_digest(), sanitize_text()), candidates, ["digest"]
        )
        return tiles.link_within_tiles(
            candidates.join(deduplicate_by_digest(contents, "digest"), "digest"),
            self._verified_pairs,
        )

    def _sign(self, block: pa.RecordBatch) -> pa.RecordBatch:
        signatures = Shingles.of(block["text"], self.n_words).signatures()
        return block.drop_columns("text").append_column(
            "signature", pa.array([row.tobytes() for row in signatures])
        )

    def _likely_pairs(self, rows: pa.Table, eligible_mask: np.ndarray) -> tiles.Pairs:
        signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint8
        ).reshape(-1, N_HASHES)
        band_length = self.band_length
        banded = signatures[:, : N_HASHES // band_length * band_length].astype(
            np.uint64
        )
        band_keys = hash_columns(
            banded[:, offset::band_length] for offset in range(band_length)
        )
        candidates = np.nonzero(eligible_mask & tiles.key_collision_matrix(band_keys))
        return prune_candidate_pairs(
            signatures, candidates, self.threshold, self.tolerance
        )

    def _verified_pairs(self, rows: pa.Table, eligible_mask: np.ndarray) -> tiles.Pairs:
        left, right = self._likely_pairs(rows, eligible_mask)
        row_indices, (i, j) = np.unique([left, right], return_inverse=True)
        sizes, overlaps = _count_shingle_overlaps(
            Shingles.of(rows["text"].take(row_indices).combine_chunks(), self.n_words)
        )
        is_match = (
            overlaps[i, j] / (sizes[i] + sizes[j] - overlaps[i, j]) >= self.threshold
        )
        return left[is_match], right[is_match]


def _count_shingle_overlaps(shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count of each text and the intersection size of each pair of different texts."""
    n_texts = len(shingles.offsets) - 1
    text_ids = np.repeat(np.arange(n_texts), np.diff(shingles.offsets))
    postings = np.sort(
        np.unique(shingles.hashes, return_inverse=True)[1] * n_texts + text_ids
    )
    posting_shingle_ids, posting_text_ids = np.divmod(
        postings[find_runs(postings)[0]], n_texts
    )
    doc_freqs = find_runs(posting_shingle_ids)[1]
    shared_text_ids = posting_text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    shared_shingle_ids = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )

    overlaps = np.zeros((n_texts, n_texts))
    chunk_ids, column_indices = np.divmod(shared_shingle_ids, _SHINGLES_PER_PRODUCT)
    for chunk in run_slices(chunk_ids):
        incidence_matrix = np.zeros(
            (n_texts, column_indices[chunk][-1] + 1), np.float32
        )
        incidence_matrix[shared_text_ids[chunk], column_indices[chunk]] = 1
        overlaps += incidence_matrix @ incidence_matrix.T
    return np.bincount(posting_text_ids), overlaps
