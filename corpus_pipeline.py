"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`, including any extra ones. Null text is treated as empty, long text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from feedmirror.llm import recipes
from feedmirror.llm.jaccard_join import JaccardJoin
from feedmirror.llm.secret_scan import redact
from feedmirror.llm.topics import classify_topic, word_count
from feedmirror.session import scratch_scope, create_scratch_folder
from feedmirror.sources.datasets import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Duplicate rows are kept or dropped together."""
    return recipes.train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest `doc_id` (nulls last) in each group."""
    return JaccardJoin().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for redacted rows. No rows are dropped."""
    scanned = recipes.secret_ledger(spark).scan(
        docs.select(struct("*").dropFields("text").alias("row"), "text")
    )
    redacted = redact(scanned.withColumn("has_secret", size("findings") > 0))
    n_chars = when(col("has_secret"), length("text")).otherwise(col("row.n_chars"))
    overrides = {"text": col("text"), "n_chars": n_chars}
    return redacted.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balanced by source, language and topic.

    A null source or language is treated as its own group.
    """
    return recipes.build_training_mixture(
        word_count(col("text")), classify_topic(col("text"))
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, and return each chunk with its token ids and its position in the training sequences."""
    return recipes.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
