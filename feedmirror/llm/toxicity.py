"""Score documents for toxicity based on the clauses matched by the abuse grammar.

A clause's log-odds of being abusive are the weight of its best path through the grammar (`abuse_grammar.py`). A
document is toxic if any clause is abusive. Training on labeled documents, in any language, extends the insult
lexicon and fits the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    log,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedmirror.llm.abuse_grammar import (
    INSULT,
    MILD_INSULT,
    REPEATED,
    STEM_WILDCARD,
    Lexicon,
    match_clauses,
    stems_of,
    extract_words,
)
from feedmirror.llm.minhash import Shingles
from feedmirror.llm.tasks import (
    map_text_blocks,
    repartition_if_small,
    ship_library,
    iter_text_blocks,
)
from feedmirror.llm.texts import select_id_and_text, sanitize_text
from feedmirror.operators.groups import ascending, first_per_key
from feedmirror.session import materialize

# Prior log-odds for each feature. `background` applies to a document with no matched clause.
PRIOR_WEIGHTS = {
    "background": -4.0,
    "insult": 0.5,
    "threat": 1.0,
    "mild": -1.5,
    REPEATED: 1.0,
    "targeted": 2.0,
    "negated": -5.0,
    "reported": -4.5,
}

_PRIOR_VARIANCE = 9.0
_BLOCK_BYTES = 1 << 20
_DEDUP_BANDS = 8
# Minimum toxic fraction of the documents containing an entry for it to count as an insult or a mild insult.
_PRECISION, _MILD_PRECISION = 0.9, 0.7
_FALSE_POSITIVES_PER_FREQUENCY = 0.1
_MIN_OTHER_FORMS = 3
_CLAUSES_TYPE = pa.list_(pa.struct({"reading": pa.string(), "n": pa.int64()}))
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "n_clauses": pa.int64(), "clauses": _CLAUSES_TYPE}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier defined by learned `insults` and grammar `weights`. The defaults need no training."""

    insults: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row, returning `doc_id`, `score` (0 to 1), `n_clauses` matched, and their parses in `clauses`.

        The score depends only on the text. Null or empty text gets the background score, and text is never truncated.
        Duplicate rows produce identical output rows, a null `doc_id` is passed through, other columns are ignored, and
        an empty input produces an empty result.
        """
        return self._with_scores(
            repartition_if_small(select_id_and_text(documents)), "doc_id"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below `threshold`, with all their columns. The filter itself needs no shuffle."""
        df = repartition_if_small(documents.select(struct("*").alias("row"))).select(
            "row", sanitize_text("row.text")
        )
        return (
            self._with_scores(df, "row").where(col("score") < threshold).select("row.*")
        )

    def _with_scores(self, df: DataFrame, passthrough_col: str) -> DataFrame:
        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(self.insults)
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                predictions = pa.array(
                    [self._judge(text, lexicon) for text in block["text"].to_pylist()],
                    _PREDICTION_TYPE,
                )
                yield pa.record_batch(
                    {passthrough_col: block[passthrough_col], "verdict": predictions}
                )

        ship_library(df.sparkSession)
        schema = df.select(passthrough_col).schema.add(
            "verdict", from_arrow_type(_PREDICTION_TYPE)
        )
        return (
            df.select(passthrough_col, "text")
            .mapInArrow(score_blocks, schema)
            .select(passthrough_col, "verdict.*")
        )

    def _judge(
        self, text: str, lexicon: Lexicon
    ) -> tuple[float, int, list[tuple[str, int]]]:
        def sum_weights(features: frozenset[str]) -> float:
            return math.fsum(map(self.weights.get, features))

        clauses = [
            max(sorted(parses, key=sorted), key=sum_weights)
            for parses in match_clauses(text, lexicon)
        ]
        counts = Counter(
            features | {REPEATED} if len(clauses) > 1 else features
            for features in clauses
        )
        terms = [
            (self.weights["background"], 1),
            *((sum_weights(features), n) for features, n in counts.items()),
        ]
        hazard = math.fsum(n * math.log1p(math.exp(log_odds)) for log_odds, n in terms)
        return (
            -math.expm1(-hazard),
            counts.total(),
            sorted((" ".join(sorted(parse)), n) for parse, n in counts.items()),
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_insults: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` of the ids in `labels` (`doc_id`, `toxic`), sampled by hash.

    Null labels and labels with no matching document are ignored. An id with conflicting labels is treated as toxic,
    and an id with several texts uses the first in sort order. At most `max_insults` entries are added to the lexicon.
    Returns the default model if there are no examples.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    training_labels = labels_by_id.agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    training_labels = training_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labeled = select_id_and_text(documents).join(broadcast(training_labels), "doc_id")
    examples = _drop_near_duplicates(
        materialize(first_per_key(labeled, ["doc_id"], ascending("text")))
    )

    model = ToxicityModel(_learn_insults(examples, max_insults))
    patterns = (
        model._with_scores(examples, "toxic")
        .groupBy("toxic", "clauses")
        .count()
        .collect()
    )
    return replace(model, weights=_fit_weights(sorted(patterns)))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep the examples that have the minimum `doc_id` in all of their MinHash buckets.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as an insult.
    """

    def compute_band_keys(block: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.ascontiguousarray(
            Shingles.of(block["text"], 3).signatures(4 * _DEDUP_BANDS)
        ).view(np.int32)
        return block.drop_columns("text").append_column("keys", pa.array(list(keys)))

    texts = repartition_if_small(examples.select("doc_id", "text"))
    band_keys = map_text_blocks(
        texts, compute_band_keys, "doc_id long, keys array<int>", _BLOCK_BYTES
    )
    buckets = band_keys.select(
        "doc_id", posexplode("keys").alias("test", "key")
    ).groupBy("test", "key")
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = materialize(min_id_counts.where(col("count") == _DEDUP_BANDS))
    return repartition_if_small(
        examples.join(broadcast(canonical_ids), "doc_id", "left_semi")
    )


def _learn_insults(examples: DataFrame, max_insults: int) -> dict[str, str]:
    """Find the words and stems that occur mostly in toxic documents, at a statistically significant rate.

    A second pass counts only the toxic documents that the first-pass lexicon misses. Against that lower base rate,
    insults in languages with few examples also become significant.
    """

    def aggregate_entry_counts(df: DataFrame) -> DataFrame:
        block_counts = map_text_blocks(
            df, _count_entries, "entry string, n long, n_toxic long", _BLOCK_BYTES
        )
        return block_counts.groupBy("entry").agg(
            F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
        )

    counts = materialize(aggregate_entry_counts(examples))
    first_pass = _select_significant_entries(counts, max_insults)
    scored = ToxicityModel(first_pass)._with_scores(
        examples.where("toxic").withColumn("row", struct("*")), "row"
    )
    # Materialize here, because two Python operators in one stage would keep two workers alive per task.
    false_negatives = materialize(scored.where("n_clauses = 0").select("row.*"))
    false_negative_counts = aggregate_entry_counts(false_negatives).selectExpr(
        "entry", "n AS n_left"
    )
    joined = counts.join(false_negative_counts, "entry", "left").fillna({"n_left": 0})
    residual = materialize(
        joined.selectExpr(
            "entry", "n - n_toxic + n_left AS n", "n_left AS n_toxic"
        ).where("n > 0")
    )
    return (
        _select_significant_entries(residual, max_insults - len(first_pass))
        | first_pass
    )


def _select_significant_entries(counts: DataFrame, limit: int) -> dict[str, str]:
    # Small enough to broadcast: there are at most as many distinct frequencies as examples.
    by_frequency = counts.groupBy("n").agg(F.count("*").alias("n_rivals"))
    total, total_toxic = counts.agg(F.sum("n"), F.sum("n_toxic")).first()
    if not total_toxic or total_toxic == total:
        return {}

    # By the Chernoff bound, a non-toxic entry reaches log-likelihood ratio `llr` with probability at most exp(-llr).
    base_rate = total_toxic / total
    n = col("n")
    n_toxic = col("n_toxic")
    outcomes = [(n_toxic, base_rate), (n - n_toxic, 1 - base_rate)]
    llr = sum(
        when(count > 0, count * log(count / n / expected)).otherwise(0.0)
        for count, expected in outcomes
    )
    candidates = counts.where(n_toxic / n >= max(_MILD_PRECISION, base_rate)).join(
        broadcast(by_frequency), "n"
    )
    significant = candidates.where(
        llr >= log(col("n_rivals") / _FALSE_POSITIVES_PER_FREQUENCY)
    )
    top_entries = _drop_redundant_stems(
        significant.orderBy(llr.desc(), "entry").limit(limit).collect()
    )
    return {
        row.entry: INSULT if row.n_toxic / row.n >= _PRECISION else MILD_INSULT
        for row in top_entries
    }


def _drop_redundant_stems(entries: Sequence[Row]) -> Iterator[Row]:
    """Drop stems whose counts are explained by one longer entry, e.g. "dis*" by "disgusting"."""
    dominant_forms: dict[str, Row] = {}
    for row in sorted(entries, key=lambda row: row.n_toxic):
        dominant_forms.update(
            (stem, row)
            for stem in stems_of(row.entry.removesuffix(STEM_WILDCARD))
            if stem != row.entry
        )
    for row in entries:
        form = dominant_forms.get(row.entry)
        if not form or row.n_toxic - form.n_toxic >= max(
            _MIN_OTHER_FORMS, _MILD_PRECISION * (row.n - form.n)
        ):
            yield row


def _count_entries(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the document frequency of each word and stem in the block, overall and among toxic documents."""
    doc_freq = Counter()
    toxic_doc_freq = Counter()
    get_stems = cache(stems_of)
    for text, is_toxic in zip(block["text"].to_pylist(), block["toxic"].to_pylist()):
        words = set(extract_words(text))
        entries = words.union(*map(get_stems, words))
        doc_freq.update(entries)
        toxic_doc_freq.update(entries if is_toxic else ())
    columns = [
        list(doc_freq),
        list(doc_freq.values()),
        [toxic_doc_freq.get(entry, 0) for entry in doc_freq],
    ]
    return pa.record_batch(
        columns,
        pa.schema({"entry": pa.string(), "n": pa.int64(), "n_toxic": pa.int64()}),
    )


def _fit_weights(patterns: Sequence[Row], n_iterations: int = 400) -> dict[str, float]:
    """Fit maximum a posteriori weights under a Gaussian prior, given document counts by label and clause parses."""
    parses = sorted(
        {
            "background",
            *(clause.reading for pattern in patterns for clause in pattern.clauses),
        }
    )
    design = np.array(
        [[name in parse.split() for name in PRIOR_WEIGHTS] for parse in parses], float
    )
    counters = [{"background": 1, **dict(pattern.clauses)} for pattern in patterns]
    parse_counts = np.array(
        [counts.get(parse, 0) for counts in counters for parse in parses]
    ).reshape(-1, len(parses))
    is_toxic, n_documents = (
        np.array([pattern[name] for pattern in patterns]) for name in ("toxic", "count")
    )

    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    step_sizes = np.full_like(prior, 0.1)
    prev_gradient = np.zeros_like(prior)
    for _ in range(n_iterations):
        log_odds = design @ weights
        hazard = parse_counts @ np.logaddexp(0, log_odds)
        hazard_grad = n_documents * np.where(
            is_toxic, np.exp(-hazard) / -np.expm1(-hazard), -1
        )
        gradient = (hazard_grad @ parse_counts / (1 + np.exp(-log_odds))) @ design - (
            weights - prior
        ) / _PRIOR_VARIANCE
        # Rprop update: each weight's step size grows while its gradient keeps the same sign, and shrinks otherwise.
        step_sizes = np.minimum(
            step_sizes * np.where(gradient * prev_gradient > 0, 1.2, 0.5), 1.0
        )
        weights = weights + step_sizes * np.sign(gradient)
        prev_gradient = gradient
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))
