"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) trained on a full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Start tokens pad the initial
contexts. Spark counts the words, then the highest-order n-grams; each order then supplies the continuation counts for
the order below. Every order is stored as sorted hash arrays that scoring tasks memory-map, so scoring needs no shuffle
and the model is never collected on a single machine.

Shuffle data is several times larger than the corpus, so large corpora are counted in multiple passes, each of which
cleans up its own shuffle files. A pass handles the n-grams whose penultimate word is in its vocabulary partition
(`share`). Their suffixes have the same penultimate word and their prefixes end with it, so only unigram counts need to
be aggregated across passes. Passes read the texts as word ids from scratch storage to avoid tokenizing them again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, inline, least, lit, struct

from feedmirror.llm.arrays import (
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
)
from feedmirror.llm.hash_arrays import ShardedHashMap, hash_to_shard
from feedmirror.llm.tasks import SharedFiles, map_text_blocks, repartition_if_small
from feedmirror.llm.texts import select_id_and_text, estimate_text_bytes
from feedmirror.llm.words import split_words
from feedmirror.session import (
    materialize,
    eager_shuffle_cleanup,
    scratch_scope,
    create_scratch_folder,
)
from feedmirror.sources.filesystem import Folder, OwnedFolder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNTING_BLOCK_BYTES = 8 << 20
_SCORING_BLOCK_BYTES = 4 << 20
# Process each block in segments so that temporary arrays fit in the CPU cache.
_TOKENS_PER_SEGMENT = 1 << 14
_MAX_PASS_BITS = 3
_END_HASH = np.uint64(0)
# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Per context: number of distinct next words, how many have count 2, how many have count 3+, and total count above 3.
_FOLLOWER_COLUMNS = ("followers", "twice", "often", "excess")
_STATISTIC_COLUMNS = ("count", *_FOLLOWER_COLUMNS)
_METADATA_FILE = "model.json"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a language model whose tables are stored in `files`."""

    files: SharedFiles
    order: int
    shard_bits: int
    n_tokens: int = 0
    n_words: int = 0
    discounts: tuple[tuple[float, float, float], ...] = ()
    empty_context: tuple[int, ...] = ()
    pass_bits: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model saved by `train`. Metadata is written last, so a partially written model fails to load."""
        folder = Folder(spark, path)
        return cls(
            SharedFiles(folder.uri), **json.loads(folder.read_file(_METADATA_FILE))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` and `perplexity` per input row.

        `score` is the text's log10 probability; `unigram_score` is the same under an add-half smoothed unigram model.
        Null text is treated as empty and has only the end token. Long texts are not truncated, duplicate rows get
        identical results, null `doc_id`s are preserved, and other columns are ignored. Empty input produces empty output.
        """
        tables = {length: self.table(length) for length in range(1, self.order + 1)}
        contexts = {length: self.contexts(length) for length in range(2, self.order)}
        score_fn = partial(_score_block, self, self.vocabulary(), tables, contexts)
        scores = map_text_blocks(
            repartition_if_small(select_id_and_text(documents)),
            score_fn,
            _SCORE_SCHEMA,
            _SCORING_BLOCK_BYTES,
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def vocabulary(self) -> ShardedHashMap:
        """Return the table of word ids and counts. Values are unique per word, so it needs wider entries."""
        return ShardedHashMap(self.files, "words", 2, self.shard_bits, entry_bytes=8)

    def table(self, length: int) -> ShardedHashMap:
        """Return the count table for n-grams of the given length. The unigram table also holds context statistics."""
        n_values = len(_STATISTIC_COLUMNS) if length == 1 < self.order else 1
        return ShardedHashMap(self.files, f"order-{length}", n_values, self.shard_bits)

    def contexts(self, length: int) -> ShardedHashMap:
        """Return the statistics table for contexts of the given length (two or more words).

        Most contexts occur only once. These are omitted, since `table` distinguishes them from unseen contexts.
        """
        return ShardedHashMap(
            self.files, f"contexts-{length}", len(_FOLLOWER_COLUMNS), self.shard_bits
        )


def train(
    documents: DataFrame,
    order: int = 3,
    path: str | None = None,
    shard_bytes: int = 8 << 20,
) -> LanguageModel:
    """Train a model on the `text` column and save it to a new shared folder at `path`, or to scratch storage.

    Each shard covers at most `shard_bytes` of text; sharding does not affect scores. Null text is treated as empty,
    and duplicate rows are each counted. With empty input, every token is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    texts = repartition_if_small(select_id_and_text(documents).select("text"))
    files = SharedFiles(
        OwnedFolder(spark, path).uri
        if path
        else create_scratch_folder(spark, "language-model")
    )
    size_bits = (estimate_text_bytes(documents) // shard_bytes).bit_length()
    pass_bits = min(size_bits, _MAX_PASS_BITS) if order > 1 else 0
    shard_bits = max(
        size_bits, pass_bits + (spark.sparkContext.defaultParallelism - 1).bit_length()
    )
    model, id_type = _write_vocabulary(
        LanguageModel(files, order, shard_bits, pass_bits=pass_bits), texts
    )

    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        encode_fn = partial(_encode_block, model, model.vocabulary(), id_type)
        encoded_texts = materialize(
            map_text_blocks(texts, encode_fn, "text binary", _COUNTING_BLOCK_BYTES)
        )
        partial_stats = [
            _run_counting_pass(model, encoded_texts, id_type, share)
            for share in range(1 << pass_bits)
        ]
        unigram_stats = _sum_by_keys(reduce(DataFrame.union, partial_stats), _words(1))
        sharded_stats = unigram_stats.withColumn(
            "shard", _compute_shard_id([col("word_0")], shard_bits)
        )
        _write_shards(
            shard_bits, sharded_stats, partial(_write_ngrams, model, 1, 0)
        ).count()
    model = _fit_discounts(spark, model)
    metadata = {name: value for name, value in vars(model).items() if name != "files"}
    Folder(spark, files.uri).write_file(_METADATA_FILE, json.dumps(metadata).encode())
    return model


def sum_ngrams(
    counts: DataFrame,
    order: int,
    shard_bits: int,
    store: Callable[[int, int, pa.Table], None] | None = None,
) -> dict[int, DataFrame]:
    """Compute `count` and `shard` for n-grams of every length from partial counts of the highest order.

    `counts` has word id columns `word_0`, `word_1`, etc. and a `count`. Each n-gram adds one to the continuation count
    of its suffix, and each bigram also contributes to the context statistics of its first word. Evaluating the unigrams
    calls `store(length, shard, rows)` on the higher orders as a side effect, which avoids aggregating them twice.
    """

    def with_shard(df: DataFrame, words: list[str]) -> DataFrame:
        return df.withColumn(
            "shard",
            _compute_shard_id(
                _get_shard_key([col(word) for word in words]), shard_bits
            ),
        )

    words, count = _words(order), col("count")
    counts_by_order = {
        order: _sum_by_keys(with_shard(counts, words), ["shard", *words])
    }
    for length in range(order - 1, 0, -1):
        higher_order_cols, words = [col(word) for word in words], _words(length)
        higher_order_df = (
            _write_shards(
                shard_bits, counts_by_order[length + 1], partial(store, length + 1)
            )
            if store
            else counts_by_order[length + 1]
        )
        if length > 1:
            lower_order_df = higher_order_df.select(
                *higher_order_cols[1:], lit(1)
            ).toDF(*words, "count")
        else:
            names = [*words, *_STATISTIC_COLUMNS]
            suffix_and_prefix = [
                struct(
                    *(
                        lit(value).cast("long").alias(name)
                        for name, value in zip(names, values)
                    )
                )
                for values in (
                    [higher_order_cols[1], 1, 0, 0, 0, 0],
                    [
                        higher_order_cols[0],
                        0,
                        1,
                        count == 2,
                        count >= 3,
                        greatest(count - 3, lit(0)),
                    ],
                )
            ]
            lower_order_df = higher_order_df.select(inline(array(*suffix_and_prefix)))
        counts_by_order[length] = with_shard(_sum_by_keys(lower_order_df, words), words)
    return counts_by_order


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _TokenizedBlock:
    """Dictionary-encoded tokens for a block of texts. The hash of token `i` is `hashes[index[i]]`."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        self.hashes = np.append(words.distinct_hashes(), _END_HASH)
        self.index = np.insert(
            words.index, np.cumsum(words.per_text), len(words.distinct)
        )
        self.per_text = words.per_text + 1

    def padded(self, ids: np.ndarray, pad_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with each text left-padded by start tokens, and the positions of the original tokens."""
        offsets = sizes_to_offsets(self.per_text + pad_length)
        positions = concat_ranges(offsets[:-1] + pad_length, self.per_text)
        sequence = np.full(offsets[-1], _START_ID)
        sequence[positions] = ids[self.index]
        return sequence, positions


def _write_vocabulary(
    model: LanguageModel, texts: DataFrame
) -> tuple[LanguageModel, np.dtype]:
    """Write the vocabulary. Return the model with token and word counts set, and the smallest dtype that fits all ids."""

    def count_words(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _TokenizedBlock(block["text"])
        hashes = hash_columns([tokens.hashes])
        counts = np.bincount(tokens.index)
        columns = {
            "shard": hash_to_shard(hashes, model.shard_bits),
            "hash": hashes.view(np.int64),
            "count": counts,
        }
        return pa.record_batch(columns).filter(counts > 0)

    def write_shard(shard: int, rows: pa.Table) -> None:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(hashes)
        counts = rows["count"].to_numpy()[sort_indices]
        # Frequent words get small ids, which compress well. Assigning ids needs no coordination between shards.
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        ids = _FIRST_WORD_ID + (rank << model.shard_bits) + shard
        model.vocabulary().write(shard, hashes[sort_indices], np.array([ids, counts]))

    counts = map_text_blocks(
        texts, count_words, "shard long, hash long, count long", _COUNTING_BLOCK_BYTES
    )
    written_counts = _write_shards(
        model.shard_bits, _sum_by_keys(counts, ["shard", "hash"]), write_shard
    )
    shard_stats = written_counts.groupBy("shard").agg(
        F.count("*").alias("n_words"), F.sum("count").alias("n_tokens")
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        n_tokens, n_words, max_shard_words = (
            shard_stats.agg(F.sum("n_tokens"), F.sum("n_words"), F.max("n_words"))
            .fillna(0)
            .first()
        )
    id_type = np.min_scalar_type(_FIRST_WORD_ID + (max_shard_words << model.shard_bits))
    return replace(model, n_tokens=n_tokens, n_words=n_words), id_type


def _encode_block(
    model: LanguageModel,
    vocabulary: ShardedHashMap,
    id_type: np.dtype,
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    """Encode each `text` as a binary sequence of token ids, including start tokens."""
    tokens = _TokenizedBlock(block["text"])
    sequence, _ = tokens.padded(
        vocabulary.look_up(hash_columns([tokens.hashes]))[0], model.order
    )
    offsets = sizes_to_offsets(tokens.per_text + model.order) * id_type.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sequence.astype(id_type))]
    return pa.record_batch(
        {
            "text": pa.Array.from_buffers(pa.large_binary(), len(block), buffers).cast(
                pa.binary()
            )
        }
    )


def _run_counting_pass(
    model: LanguageModel, encoded_texts: DataFrame, id_type: np.dtype, share: int
) -> DataFrame:
    """Count and write one pass's n-grams of order 2 and above, and return its partial unigram statistics."""

    def extract_ngrams(block: pa.RecordBatch) -> pa.RecordBatch:
        sequence = np.frombuffer(
            b"".join(block["text"].to_numpy(zero_copy_only=False)), id_type
        )
        positions = (
            np.flatnonzero(
                (_compute_shard_id([sequence[:-1]], model.pass_bits) == share)
                & (sequence[1:] != _START_ID)
            )
            + 1
        )
        ids = [
            sequence[positions - lag].astype(np.int64)
            for lag in reversed(range(model.order))
        ]
        return pa.record_batch(ids, words)

    def write_shard(length: int, shard: int, rows: pa.Table) -> None:
        _write_ngrams(model, length, share, shard, rows)

    words = _words(model.order)
    ngrams = map_text_blocks(
        encoded_texts,
        extract_ngrams,
        ", ".join(f"{word} long" for word in words),
        _COUNTING_BLOCK_BYTES,
    )
    counts_by_order = sum_ngrams(
        ngrams.withColumn("count", lit(1)),
        model.order,
        model.shard_bits - model.pass_bits,
        write_shard,
    )
    return materialize(counts_by_order[1].drop("shard"))


def _sum_by_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _write_shards(
    shard_bits: int, df: DataFrame, store: Callable[[int, pa.Table], None]
) -> DataFrame:
    """Write every shard, including empty ones, and pass its rows through unchanged."""

    def write_and_pass_through(key, rows, _):
        store(key[0].as_py(), rows)
        return rows

    all_shards = (
        df.sparkSession.range(0, 1 << shard_bits, numPartitions=1)
        .toDF("shard")
        .groupBy("shard")
    )
    return (
        df.groupBy("shard")
        .cogroup(all_shards)
        .applyInArrow(write_and_pass_through, df.schema)
    )


def _words(length: int) -> list[str]:
    return [f"word_{position}" for position in range(length)]


def _compute_shard_id(
    words: Sequence[Column] | Sequence[np.ndarray], shard_bits: int
) -> Column | np.ndarray:
    """Shard by the sum of the word ids. Their low bits come from word hashes, so distinct n-grams spread evenly."""
    total = reduce(add, words)
    mask = (1 << shard_bits) - 1
    return total.bitwiseAND(mask) if isinstance(total, Column) else total & mask


def _get_shard_key(words: Sequence) -> Sequence:
    """Return the words that form an n-gram's shard key.

    N-grams of three or more words are sharded by context. This co-locates all n-grams with the same context, so context
    statistics need no extra shuffle. Rows are pre-aggregated, so even the most frequent context has at most one per word.
    """
    return words[:-1] if len(words) > 2 else words


def _global_shard_id(
    model: LanguageModel, share: int | np.ndarray, shard: int | np.ndarray
) -> int | np.ndarray:
    """Convert a per-pass shard id to a global one. Passes occupy consecutive id ranges."""
    return share << (model.shard_bits - model.pass_bits) | shard


def _hash_ngrams(
    model: LanguageModel, words: Sequence[np.ndarray], share: int | np.ndarray
) -> np.ndarray:
    """Return shard-prefixed n-gram hashes. Unigrams are not partitioned by pass, so they ignore `share`."""
    if len(words) == 1:
        return _hash_with_shard_prefix(
            model, words, _compute_shard_id(words, model.shard_bits)
        )
    shard = _compute_shard_id(_get_shard_key(words), model.shard_bits - model.pass_bits)
    return _hash_with_shard_prefix(model, words, _global_shard_id(model, share, shard))


def _hash_contexts(
    model: LanguageModel, words: Sequence[np.ndarray], share: int | np.ndarray
) -> np.ndarray:
    """Hash each n-gram's context, assigning it to the same shard as the n-grams that extend it."""
    shard = _compute_shard_id(_get_shard_key(words), model.shard_bits - model.pass_bits)
    return _hash_with_shard_prefix(
        model, words[:-1], _global_shard_id(model, share, shard)
    )


def _hash_with_shard_prefix(
    model: LanguageModel, words: Sequence[np.ndarray], shard: np.ndarray
) -> np.ndarray:
    """Hash the words and put the shard id in the leading bits."""
    return (
        shard.view(np.uint64) << 1 << (63 - model.shard_bits)
        | hash_columns(words) >> model.shard_bits
    )


def _write_ngrams(
    model: LanguageModel, length: int, share: int, shard: int, rows: pa.Table
) -> None:
    words = [rows[word].to_numpy() for word in _words(length)]
    global_shard = _global_shard_id(model, share, shard)
    hashes = _hash_ngrams(model, words, share)
    table = model.table(length)
    sort_indices = np.argsort(hashes)
    statistics = np.array(
        [rows[name].to_numpy() for name in _STATISTIC_COLUMNS[: table.n_values]]
    )
    table.write(
        global_shard, hashes[sort_indices], statistics.take(sort_indices, axis=1)
    )
    if length > 2:
        hashes = _hash_contexts(model, words, share)
        sort_indices = np.argsort(hashes)
        starts, sizes = find_runs(hashes[sort_indices])
        counts = statistics[0][sort_indices]
        context_stats = np.array(
            [segment_sums(values, sizes) for values in _compute_follower_stats(counts)]
        )
        repeated = np.flatnonzero((sizes > 1) | (counts[starts] > 1))
        model.contexts(length - 1).write(
            global_shard,
            hashes[sort_indices[starts[repeated]]],
            context_stats[:, repeated],
        )


def _compute_follower_stats(count: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context's statistics, given its count."""
    return [count > 0, count == 2, count >= 3, np.maximum(count - 3, 0)]


def _fit_discounts(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Compute the discounts for each order and the empty-context statistics from the stored counts."""

    def read_count_frequencies(batches):
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length in range(1, model.order + 1):
                (count, *_), frequency = model.table(length).value_frequencies(shard)
                yield pa.record_batch(
                    {
                        "length": np.full_like(count, length),
                        "count": count,
                        "n": frequency,
                    }
                )

    count_frequencies = spark.range(1 << model.shard_bits).mapInArrow(
        read_count_frequencies, "length long, count long, n long"
    )
    excess_expr = expr("sum(n * greatest(count - 3, 0))")
    histogram = count_frequencies.groupBy("length", least("count", lit(5))).agg(
        F.sum("n"), excess_expr
    )
    counts_of_counts, excess = np.zeros((2, model.order + 1, 6), np.int64)
    for length, count, n, bucket_excess in histogram.collect():
        counts_of_counts[length, count], excess[length, count] = n, bucket_excess
    return replace(
        model,
        discounts=tuple(
            estimate_discounts(*row[1:5]) for row in counts_of_counts[1:].tolist()
        ),
        empty_context=(
            *(
                _compute_follower_stats(np.arange(6))[:-1] @ counts_of_counts[1]
            ).tolist(),
            int(excess[1].sum()),
        ),
    )


def _compute_backoff_weights(
    discounts: Sequence[float], contexts: np.ndarray
) -> np.ndarray:
    """Return each context's total count and the mass that discounting reserves for the next lower order."""
    n1_plus, n2, n3_plus, excess = contexts
    backoff_mass = (
        discounts[0] * (n1_plus - n2 - n3_plus)
        + discounts[1] * n2
        + discounts[2] * n3_plus
    )
    return np.array([n1_plus + n2 + 2 * n3_plus + excess, backoff_mass])


def _interpolate(
    discounts: Sequence[float],
    count: np.ndarray,
    weights: np.ndarray,
    probability: np.ndarray,
) -> None:
    """Interpolate probabilities with the next higher order, in place. Those with an unseen context are unchanged."""
    total, backoff_mass = weights
    mass = (
        count
        - np.array([0, *discounts]).take(count, mode="clip")
        + backoff_mass * probability
    )
    np.divide(mass, total, out=probability, where=total > 0)


def _score_block(
    model: LanguageModel,
    vocabulary: ShardedHashMap,
    tables: dict[int, ShardedHashMap],
    contexts: dict[int, ShardedHashMap],
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    tokens = _TokenizedBlock(block["text"])
    ids, word_counts = vocabulary.look_up(hash_columns([tokens.hashes]))
    sequence, positions = tokens.padded(ids, model.order)
    segments = [
        slice(start, start + _TOKENS_PER_SEGMENT)
        for start in range(0, len(positions), _TOKENS_PER_SEGMENT)
    ]

    def lag_within_text(values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[sizes_to_offsets(tokens.per_text)[:-1]] = fill_value
        return shifted

    def look_up(table: ShardedHashMap, hash_fn: Callable, length: int) -> np.ndarray:
        hashes = np.empty(len(positions), np.uint64)
        for segment in segments:
            words = [
                sequence.take(positions[segment] - lag)
                for lag in reversed(range(length))
            ]
            hashes[segment] = hash_fn(
                model, words, _compute_shard_id([words[-2]], model.pass_bits)
            )
        return table.look_up(hashes)

    # Look up each distinct unigram once, with the start token appended last.
    unigram_stats = tables[1].look_up(
        _hash_ngrams(model, [np.append(ids, _START_ID)], 0)
    )
    probability = np.full(len(ids) + 1, 1 / (model.n_words + 1))
    discounts = model.discounts[0]
    _interpolate(
        discounts,
        unigram_stats[0],
        _compute_backoff_weights(discounts, np.array(model.empty_context)),
        probability,
    )
    probability = probability.take(tokens.index)

    if model.order > 1:
        [count], discounts = look_up(tables[2], _hash_ngrams, 2), model.discounts[1]
        weights = _compute_backoff_weights(discounts, unigram_stats[1:])
        prev_indices = lag_within_text(tokens.index, len(ids))
        for segment in segments:
            _interpolate(
                discounts,
                count[segment],
                weights.take(prev_indices[segment], axis=1),
                probability[segment],
            )

    for length, discounts in enumerate(model.discounts[2:], 3):
        context_stats = look_up(contexts[length - 1], _hash_contexts, length)
        # A known n-gram with no context entry is a singleton: it has one next word, with a count of 1.
        np.maximum(
            context_stats[0],
            lag_within_text(count > 0, model.n_tokens > 0),
            out=context_stats[0],
        )
        [count] = look_up(tables[length], _hash_ngrams, length)
        for segment in segments:
            _interpolate(
                discounts,
                count[segment],
                _compute_backoff_weights(discounts, context_stats[:, segment]),
                probability[segment],
            )

    unigram_scores = np.log10(
        (word_counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    )
    sum_by_text = partial(
        np.add.reduceat, indices=sizes_to_offsets(tokens.per_text)[:-1]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": tokens.per_text,
            "n_known": sum_by_text((word_counts > 0)[tokens.index], dtype=np.int64),
            "unigram_score": sum_by_text(unigram_scores[tokens.index]),
            "score": sum_by_text(np.log10(probability)),
        }
    )
