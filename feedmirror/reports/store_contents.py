"""Summary statistics for a store, computed from its stored tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from feedmirror.session import select_constants
from feedmirror.sources.catalog import get_partition_columns
from feedmirror.sources.store import LAYERS, Branch, Store


def compute_layer_totals(branches: Sequence[Branch]) -> DataFrame:
    """Count rows and distinct documents per entity and layer, plus inserts and updates for the delta layer."""
    dfs = []
    for branch in branches:
        entity = lit(branch.entity.name).alias("entity")
        # Add a placeholder row with no document for each layer so that empty tables still appear in the result.
        dfs.append(
            select_constants(
                branch.spark, entity, explode(lit(list(LAYERS))).alias("layer")
            )
        )
        for layer in LAYERS:
            columns = ["hash_dc", "dws_act"] if layer == "delta" else ["hash_dc"]
            dfs.append(
                getattr(branch, layer)
                .read()
                .select(entity, lit(layer).alias("layer"), *columns)
            )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.groupBy("entity", "layer").agg(
        count("hash_dc").alias("n_rows"),
        count_distinct("hash_dc").alias("n_documents"),
        expr("IF(layer = 'delta', count_if(dws_act = 'I'), NULL) AS n_inserts"),
        expr("IF(layer = 'delta', count_if(dws_act = 'U'), NULL) AS n_updates"),
    )


def describe_catalog(store: Store) -> DataFrame:
    """Return each table's columns, partitioning and row count, as exposed to SQL users by the catalog."""

    def describe_table(label: str, table_name: str) -> DataFrame:
        df = store.spark.table(table_name)
        partition_col = next(iter(get_partition_columns(store.spark, table_name)), None)
        return df.agg(
            lit(label).alias("table_label"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
            lit(partition_col).cast("string").alias("partition_column"),
            (count_distinct(partition_col) if partition_col else lit(None))
            .cast("long")
            .alias("n_partitions"),
            count("*").alias("n_rows"),
        )

    return reduce(
        DataFrame.union,
        (
            describe_table(label, table.catalog_name)
            for label, table in store.tables().items()
        ),
    )
