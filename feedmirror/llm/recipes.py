"""Production settings for the corpus operators, shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from feedmirror.llm import toxicity
from feedmirror.llm.mixing import Margin, Mixture
from feedmirror.llm.packing import chunk_documents, pack_chunks
from feedmirror.llm.secret_scan import ScanLedger
from feedmirror.llm.url_rules import ALLOW, BLOCK
from feedmirror.session import create_scratch_folder

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

LEDGER_CONFIG_KEY = "spark.feedmirror.secrets.ledger"


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, out of five. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.train(documents, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def secret_ledger(spark: SparkSession) -> ScanLedger:
    """Return the ledger at the path in the session config. If unset, each run gets a new ledger in scratch space."""
    return ScanLedger(
        spark,
        spark.conf.get(LEDGER_CONFIG_KEY, None)
        or create_scratch_folder(spark, "secret-ledger"),
    )


def build_training_mixture(tokens: Column, topic: Column) -> Mixture:
    """Build a mixture of half the tokens, uniform across sources and slightly upweighting rare languages and topics."""
    margins = [
        Margin(topic, exponent=0.9),
        Margin(col("lang"), exponent=0.7),
        Margin(col("source"), exponent=0.0),
    ]
    return Mixture(tokens, margins, fraction=0.5)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack documents into training sequences. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = chunk_documents(
        documents, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, with_ids
    )
    return pack_chunks(chunks, SEQUENCE_LENGTH)
