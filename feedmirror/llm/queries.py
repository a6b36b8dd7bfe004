"""Queries that apply each corpus operator to a full table of a dataset. Each query takes `(spark, data_dir)`."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from feedmirror.llm import kneser_ney, recipes
from feedmirror.llm.embedding_dedup import link_embeddings
from feedmirror.llm.jaccard_join import JaccardJoin
from feedmirror.llm.repeats import remove_duplicate_substrings
from feedmirror.llm.secret_rules import BASE_RULES
from feedmirror.llm.tasks import repartition_if_small
from feedmirror.llm.top_k import top_inner_products
from feedmirror.llm.topics import classify_topic, word_count
from feedmirror.llm.url_rules import apply_url_rules
from feedmirror.llm.vectors import is_finite
from feedmirror.session import materialize
from feedmirror.sources.datasets import read_table, read_tables


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule, and whether the page is allowed."""
    rules = spark.createDataFrame(
        pa.table([*map(list, zip(*recipes.URL_RULES))], ["host", "path", "verdict"])
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that also occur in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard threshold 0.8) and link count."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four of five folds, alongside a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = recipes.in_fold(recipes.LANGUAGE_MODEL_TEST_FOLD)
    model = kneser_ney.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the abuse grammar model, trained on the labels of four of five folds."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    scores = recipes.train_toxicity_model(documents, labels).score(documents)
    held_out = recipes.in_fold(recipes.TOXICITY_TEST_FOLD)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's training mixture sampling probability and whether it is sampled. Tokens are words."""
    derived = [
        classify_topic(col("text")).alias("topic"),
        word_count(col("text")).alias("n_tokens"),
    ]
    metadata = repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", *derived
    )
    return recipes.build_training_mixture(col("n_tokens"), col("topic")).calibrate(
        materialize(metadata)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity >= 0.93), its component, and whether it is kept."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the 4,096-token training sequences."""
    return recipes.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, with counts and a digest of the base rule findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = recipes.secret_ledger(spark).scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by inner product, after quantising to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    # Spark's floor saturates at the maximum long. Doubles anywhere near that magnitude are already integers.
    quantize_expr = "IF(abs(x) < 1e15, double(floor(256 * double(x))), 256 * double(x))"
    vectors = embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS vector"
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
