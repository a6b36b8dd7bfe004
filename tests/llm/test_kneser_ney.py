"""Test the Kneser-Ney language model against an in-memory reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmirror.llm import kneser_ney
from feedmirror.llm.hash_arrays import ShardedHashMap, hash_to_shard
from feedmirror.llm.queries import kneser_ney_scores
from feedmirror.llm.tasks import SharedFiles
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, table
from tests.rows import get_final_plan

START, END = object(), object()


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *kneser_ney.estimate_discounts(
                    *(counts_of_counts[n] for n in (1, 2, 3, 4))
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[shift:] for shift in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.totals:
            return self.probability(ngram[1:])
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total

    def row(self, text):
        tokens = tokenize(text)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(tokens), sum(token in self.words for token in tokens), score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [
        *((seed, generate_text(seed, 80, vocabulary=5 + seed)) for seed in range(60)),
        *make_edge_case_documents(),
    ]
    eval_rows = [
        *train_rows,
        (70, "W1 w2 unheard-of w3"),
        (71, generate_text(71, 200, vocabulary=90)),
    ]
    kneser_ney.train(
        documents(spark, train_rows), order, str(tmp_path / "stored model")
    )
    scores = kneser_ney.LanguageModel.load(spark, str(tmp_path / "stored model")).score(
        documents(spark, eval_rows)
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    actual = sorted(
        (row.doc_id or 0, row.n_tokens, row.n_known, row.score)
        for row in scores.collect()
    )
    expected = sorted((doc_id or 0, *reference.row(text)) for doc_id, text in eval_rows)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize(
    ("order", "shard_bytes", "n_passes"), [(3, 2000, 8), (4, 12_000, 2)]
)
def test_large_corpus_is_shuffled_in_multiple_passes(
    spark, monkeypatch, order, shard_bytes, n_passes
):
    original_sum_ngrams = kneser_ney.sum_ngrams
    pass_sizes = []

    def sum_ngrams_spy(counts, *args):
        pass_sizes.append(counts.groupBy().sum("count").first()[0])
        return original_sum_ngrams(counts, *args)

    monkeypatch.setattr(kneser_ney, "sum_ngrams", sum_ngrams_spy)
    train_rows = [
        (seed, generate_text(seed, 80, vocabulary=5 + 4 * seed)) for seed in range(60)
    ]
    eval_rows = [
        *train_rows,
        (70, "W1 w2 unheard-of w3"),
        (71, generate_text(71, 200, vocabulary=90)),
        (72, None),
    ]
    model = kneser_ney.train(
        documents(spark, train_rows), order, shard_bytes=shard_bytes
    )
    assert (
        len(pass_sizes) == n_passes
        and sum(pass_sizes) == model.n_tokens
        and max(pass_sizes) < 2 * model.n_tokens / n_passes
    )

    reference = ReferenceModel([text for _, text in train_rows], order)
    actual = sorted(
        model.score(documents(spark, eval_rows))
        .select("doc_id", "n_tokens", "n_known", "score")
        .collect()
    )
    np.testing.assert_allclose(
        actual,
        [(doc_id, *reference.row(text)) for doc_id, text in eval_rows],
        rtol=1e-9,
    )


def test_extra_passes_do_not_rescan_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = documents(spark, [(seed, generate_text(seed, 80)) for seed in range(60)])
    model = kneser_ney.train(
        input_df.mapInArrow(count_rows, input_df.schema), shard_bytes=6000
    )
    # Three scans: one each for the corpus size, the vocabulary and the token ids.
    assert model.pass_bits >= 2 and rows_read.value == 3 * 60


@pytest.mark.parametrize("order", [2, 3, 4])
def test_singleton_contexts_are_not_stored_but_contribute_to_scores(spark, order):
    train_text = "a b c a b d e"
    eval_rows = list(
        enumerate(["a b c a b d e", "a b e", "b c d", "e a b", "d e d", ""])
    )
    model = kneser_ney.train(documents(spark, [(1, train_text)]), order)
    reference = ReferenceModel([train_text], order)
    actual = sorted(
        model.score(documents(spark, eval_rows))
        .select("doc_id", "n_tokens", "n_known", "score")
        .collect()
    )
    np.testing.assert_allclose(
        actual,
        [(doc_id, *reference.row(text)) for doc_id, text in eval_rows],
        rtol=1e-9,
    )
    tables = map(model.contexts, range(2, order))
    shards = range(1 << model.shard_bits)
    sizes = [
        sum(contexts.value_frequencies(shard)[1].sum() for shard in shards)
        for contexts in tables
    ]
    assert sizes == [1, 0][: order - 2]


def test_ngram_shuffle_is_reused_for_next_lower_order(spark):
    counts = table(
        spark,
        [(1, 2, 3, 1), (2, 3, 4, 2)],
        "word_0 long, word_1 long, word_2 long, count long",
    )
    sums = kneser_ney.sum_ngrams(counts, 3, shard_bits=2)
    plan = get_final_plan(sums[2].unionByName(sums[1], allowMissingColumns=True))
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(word_0#\d+L, word_1", plan)) == 1
    )


@pytest.mark.parametrize(
    "context", [(START, START), (b"w1", b"w2"), (b"new", b"w2"), (b"new", b"new")]
)
def test_reference_model_probabilities_sum_to_one(context):
    model = ReferenceModel(
        [generate_text(seed, 80, vocabulary=5 + seed) for seed in range(60)], 3
    )
    assert sum(
        model.probability((*context, word)) for word in [*model.words, b"new"]
    ) == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.estimate_discounts(100, 0, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS
    assert kneser_ney.estimate_discounts(100, 1, 90, 1) == kneser_ney.FALLBACK_DISCOUNTS


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = kneser_ney.train(documents(spark, []), order=2)
    assert model.score(documents(spark, [])).isEmpty()
    assert tuple(model.score(documents(spark, [(1, "two words")])).collect()[0]) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


@pytest.mark.parametrize("n_keys", [0, 1, 50_000])
@pytest.mark.parametrize("entry_bytes", [6, 8])
def test_hash_map_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, n_keys, entry_bytes
):
    rng = np.random.default_rng(1)
    hash_map = ShardedHashMap(SharedFiles(str(tmp_path)), "table", 2, 2, entry_bytes)
    stored_keys, missing_keys = (
        np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
        for size in (n_keys, 50_000)
    )
    values = rng.zipf(2, (2, n_keys))
    for shard in range(4):
        in_shard = hash_to_shard(stored_keys, 2) == shard
        hash_map.write(shard, stored_keys[in_shard], values[:, in_shard].copy())
    assert (
        hash_map.look_up(stored_keys[::-1]) == values[:, ::-1]
    ).all() and not hash_map.look_up(missing_keys).any()


def test_hash_map_distinguishes_hashes_with_same_prefix(tmp_path):
    hash_map = ShardedHashMap(SharedFiles(str(tmp_path)), "table", 1, 0)
    hashes = np.arange(41, dtype=np.uint64) << 32
    hash_map.write(0, hashes[1::2], np.arange(41)[None, 1::2].copy())
    assert hash_map.look_up(hashes).tolist() == [[n * (n % 2) for n in range(41)]]


def test_counts_and_continuation_counts_use_built_in_aggregates(spark):
    blocks = [
        Counter(map(tuple, block))
        for block in np.random.default_rng(0).zipf(1.5, (6, 500, 2)).tolist()
    ]
    rows = [(*bigram, n) for block in blocks for bigram, n in block.items()]
    sums = kneser_ney.sum_ngrams(
        table(spark, rows, "word_0 long, word_1 long, count long"), 2, shard_bits=5
    )
    bigram_counts = sum(blocks, Counter())
    unigram_stats = defaultdict(lambda: np.zeros(5, int))
    for (context, next_word), n in bigram_counts.items():
        unigram_stats[next_word][0] += 1
        unigram_stats[context][1:] += [1, n == 2, n >= 3, max(n - 3, 0)]
    assert sorted(sums[2].drop("shard").collect()) == sorted(
        (*bigram, n) for bigram, n in bigram_counts.items()
    )
    assert sorted(sums[1].drop("shard").collect()) == sorted(
        (word, *counts) for word, counts in unigram_stats.items()
    )
    plan = get_final_plan(sums[1])
    assert "HashAggregate" in plan and "InArrow" not in plan


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = kneser_ney_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0
