"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from itertools import takewhile

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
PYTHON_OR_CROSS_JOIN_PATTERN = "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "blob block bucket cell class_id copies digest findings host kept key length n_links n_tokens node path piece "
    "place probability rank rule salt score shard spans start tokens topic verdict weight"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new tokens."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents(
    first_id: int = 10_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank, multi-byte and very long texts, duplicate rows and a duplicate id."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "né 😀 Ünï\x00code ΣΑΣ " * 9,
        generate_text(901, 60_000),
        generate_text(902, 40),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(903, 40)),
        (None, generate_text(902, 40)),
        (None, None),
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from `(doc_id, text)` rows, with extra columns to test name collisions."""
    return with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))


def table(spark, rows, schema: str):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def brute_force_connected_components(ids, is_linked) -> list[tuple]:
    """Return each row's id, the minimum id in its connected component (nulls last), and its degree."""
    adjacency = [
        [j for j in range(len(ids)) if i != j and is_linked(i, j)]
        for i in range(len(ids))
    ]
    labels = [float("inf") if row_id is None else row_id for row_id in ids]
    while labels != (
        new_labels := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = new_labels
    return [
        (ids[i], None if labels[i] == float("inf") else labels[i], len(adjacency[i]))
        for i in range(len(ids))
    ]


def capture_executed_plans(spark, job) -> str:
    """Run `job` and return the physical plans of all SQL executions it triggers."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    job()
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id, iter_executions()
    )
    return "\n".join(
        execution.physicalPlanDescription() for execution in new_executions
    )
