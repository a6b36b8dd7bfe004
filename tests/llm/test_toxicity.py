"""Test the abuse grammar and toxicity model training. All abusive sentences and words are synthetic test data."""

import random

import pytest

from feedmirror.llm import toxicity
from feedmirror.llm.abuse_grammar import INSULT, MILD_INSULT, Lexicon, match_clauses
from feedmirror.llm.queries import toxicity_scores
from feedmirror.llm.toxicity import ToxicityModel
from feedmirror.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "readings"),
    [
        ("What an IDIOT.", [{"insult"}]),
        ("You’re an idiot!", [{"insult targeted"}]),
        ("You are not stupid", [{"insult negated targeted"}]),
        ("She called him an idiot.", [{"insult reported targeted"}]),
        ('It read "Go away. Idiot." Moron!', [{"insult reported"}, {"insult"}]),
        ('A 5" nail, moron', [{"insult"}]),
        ("not stupid, just a moron", [{"insult negated repeated", "insult"}]),
        ("He said hello but what a moron", [{"insult"}]),
        ("I will kill you", [{"targeted threat"}]),
        ("Ich werde dich töten", [{"targeted threat"}]),
        ("I will never hurt you", [{"negated targeted threat"}]),
        ("He wrote: I will hurt you", [{"reported targeted threat"}]),
        ("This will kill the process. Did it hurt?", []),
        ("An idiom about Scunthorpe", []),
    ],
)
def test_clause_matching_uses_context(text, readings):
    assert [
        {" ".join(sorted(features)) for features in parses}
        for parses in match_clauses(text, Lexicon({}))
    ] == readings


def test_line_prefilter_preserves_all_clause_matches():
    class UnfilteredLexicon(Lexicon):
        def may_hold_focus(self, line):
            return True

    insults = {"zor*": INSULT, "blé": MILD_INSULT, "d'oh": INSULT, "not": INSULT}
    parts = [
        "Idiot",
        "zor",
        "BLÉ",
        "d",
        "oh",
        " I will ",
        "kill",
        " you ",
        "not",
        *"   '’_-.\"\n\u2028\x00😀İ7x",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=12)) for seed in range(5000)]
    lexicon = Lexicon(insults)
    unfiltered_lexicon = UnfilteredLexicon(insults)
    expected = [list(match_clauses(text, unfiltered_lexicon)) for text in texts]
    assert [list(match_clauses(text, lexicon)) for text in texts] == expected
    assert 500 < sum(map(bool, expected)) < 4500
    assert not lexicon.may_hold_focus("a razor takes skill")


def test_transducer_composition_chains_output_to_input():
    swap = Transducer.build(
        "ab", 0, lambda _, symbol: [Arc(symbol, 0), Arc("b", 0, frozenset({"swap"}))]
    )
    only_b = Transducer.build(
        "ab",
        0,
        lambda state, symbol: [Arc("b", 1 - state)] * (symbol == "b"),
        lambda state: state == 0,
    )
    assert swap.then(only_b).path_weights("ab") == {frozenset({"swap"})}
    assert swap.then(only_b).path_weights("bb") == {frozenset(), frozenset({"swap"})}
    assert not swap.then(only_b).path_weights("b")


def test_model_without_labels_drops_only_direct_abuse(spark):
    non_toxic = [
        (1, "You are not stupid."),
        (2, "She called him an idiot."),
        *make_edge_case_documents(),
    ]
    toxic = [(3, "You idiot."), (4, generate_text(1, 60_000) + ". I will kill you")]
    input_df = documents(spark, non_toxic + toxic)
    model = toxicity.train(input_df, table(spark, [], LABEL_SCHEMA))
    assert model == ToxicityModel()
    filtered_df = model.drop_toxic(input_df).select("doc_id", "text", "score")
    assert to_multiset(filtered_df.collect()) == to_multiset(
        (*row, "clash") for row in non_toxic
    )
    scores = model.score(input_df).collect()
    assert len(scores) == len(non_toxic + toxic) and all(
        0 < row.score < 1 for row in scores
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_training_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    def make_text(doc_id):
        return f"{generate_text(doc_id, 40, vocabulary=300)} {f'zorbl{doc_id % 7}' if doc_id % 10 == 0 else ''}"

    duplicated_text = " ".join(f"rare{i}" for i in range(200))
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    rows += [
        (doc_id, replace_random_words(duplicated_text, doc_id, 1) + " zorbl1")
        for doc_id in range(1000, 1300, 10)
    ]
    labels = [
        *((doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows),
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = toxicity.train(
        documents(spark, rows + make_edge_case_documents()),
        table(spark, labels, LABEL_SCHEMA),
    )

    texts = [
        "w1 zorblish w2. Zorbl3",
        f"{duplicated_text} zorro. Zorba",
        generate_text(999, 400, vocabulary=300),
    ]
    held_out_df = documents(spark, list(enumerate(texts, 1)))
    assert {
        row.doc_id for row in model.score(held_out_df).filter("score >= 0.5").collect()
    } == {1}
    assert model.weights["insult"] > toxicity.PRIOR_WEIGHTS["insult"]


def test_held_out_precision_and_recall(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    eval_df = toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    counts_df = eval_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    n_true_positives, n_predicted, n_toxic = counts_df.first()
    # About 5% of the sample's toxic labels are on texts with no abusive words, which limits recall.
    assert n_true_positives / n_predicted >= 0.95 and n_true_positives / n_toxic >= 0.9
