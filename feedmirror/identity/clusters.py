"""Resolve identities by clustering documents that share personal numbers.

Each new document gets a new surrogate key, so one person can have many keys. Throughout this module, `versions`
holds the full version history of all persons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, min_by, struct

from feedmirror.functions.aggregates import (
    descending_timestamp_key,
    latest_non_null_value,
)
from feedmirror.functions.text import null_if_empty
from feedmirror.identity.key_links import (
    get_latest_document_keys,
    aggregate_payments_by_document,
)
from feedmirror.operators.graph import (
    connected_components,
    resolve_terminal_nodes,
    build_edges_by_shared_value,
    with_component,
)
from feedmirror.operators.joins import look_up
from feedmirror.schemas import PERSONAL_DATA, build_schema
from feedmirror.session import materialize

GOLDEN_RECORD_SCHEMA = build_schema(["cluster_id", "nk", *PERSONAL_DATA, "last_seen"])


def with_cluster_id(df: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Add `cluster_id`: the smallest document hash reachable through shared personal numbers in `identifiers`."""
    edges = build_edges_by_shared_value(
        identifiers.filter("hash != ''"), "hash_dc", "hash"
    )
    return with_component(df, connected_components(edges), "hash_dc", "cluster_id")


def build_document_clusters(versions: DataFrame) -> DataFrame:
    """Return each document with its cluster id and the cluster's counts of documents, personal numbers and keys."""
    identifiers = materialize(versions.select("hash_dc", "hash", "nk").distinct())
    clustered = with_cluster_id(identifiers, identifiers)
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count_distinct("hash_dc").alias("n_documents"),
        count_distinct(null_if_empty("hash")).alias("n_numbers"),
        count_distinct("nk").alias("n_keys"),
    )
    return look_up(
        clustered.select("hash_dc", "cluster_id").distinct(),
        cluster_sizes,
        ["cluster_id"],
    )


def golden_records(versions: DataFrame) -> DataFrame:
    """Build one golden record per cluster from its earliest key and the latest non-empty value of each field."""
    attributes = versions.select(
        "hash_dc", "nk", "insert_date", *PERSONAL_DATA
    ).distinct()
    clustered = with_cluster_id(attributes, versions).withColumn(
        "age", descending_timestamp_key("insert_date")
    )
    return clustered.groupBy("cluster_id").agg(
        min_by("nk", struct("insert_date", "nk")).alias("nk"),
        *(
            latest_non_null_value(null_if_empty(name), "age").alias(name)
            for name in PERSONAL_DATA
        ),
        F.max("insert_date").alias("last_seen"),
    )


def aggregate_payments_by_cluster(
    payment_mirror: DataFrame, versions: DataFrame
) -> DataFrame:
    """Aggregate live payments per cluster.

    Identifiers on payments are also used for clustering, because they include documents that were later replaced.
    """
    identifiers = versions.select("hash_dc", "hash").union(
        payment_mirror.select("hash_dc", "hash")
    )
    return (
        with_cluster_id(aggregate_payments_by_document(payment_mirror), identifiers)
        .groupBy("cluster_id")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            count("*").alias("n_paid_documents"),
            F.sum("total_sm").alias("total_sm"),
        )
    )


def build_key_lineage(versions: DataFrame) -> DataFrame:
    """Return each key with its direct successor, its current key and the number of hops to the current key.

    Keys are ranked by last-seen time. A key's successor is the highest-ranked key that shares one of its
    personal numbers, so rank strictly increases along a chain and cycles are impossible.
    """
    ranks = versions.groupBy("nk").agg(
        struct(F.max("insert_date").alias("last_seen"), "nk").alias("rank")
    )
    numbers = versions.filter("hash != ''").select("nk", "hash").distinct()
    max_ranks = (
        look_up(numbers, ranks, ["nk"])
        .groupBy("hash")
        .agg(F.max("rank").alias("leader"))
    )
    top_neighbours = (
        look_up(numbers, max_ranks, ["hash"])
        .groupBy("nk")
        .agg(F.max("leader")["nk"].alias("next_nk"))
    )
    successors = materialize(top_neighbours.filter("next_nk != nk"))
    lineage = successors.join(
        resolve_terminal_nodes(successors).toDF("nk", "current_nk", "n_hops"), "nk"
    )
    return ranks.join(lineage, "nk", "left").selectExpr(
        "nk",
        "next_nk",
        "coalesce(current_nk, nk) AS current_nk",
        "coalesce(n_hops, 0) AS n_hops",
    )


def map_documents_to_current_keys(versions: DataFrame) -> DataFrame:
    """Return one row per document in the history, with its own key and its holder's current key."""
    return look_up(
        get_latest_document_keys(versions),
        build_key_lineage(versions).select("nk", "current_nk"),
        ["nk"],
    )
