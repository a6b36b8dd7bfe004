"""Co-locate rows with the same owner (parent key), such as the payments of one document, during a shuffle.

Rows consist mostly of pseudonyms, which compress only when equal values are close together. Partitioning by the
full key scatters them, making both the shuffle and the output files several times larger. Partitioning by owner
keeps them together, and can be reused by any grouping or window whose keys include the owner.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmirror.operators.hot_keys import HotKeys

_SMALL_INPUT_BYTES = 16 << 20
# AQE sizes partitions by compressed bytes, and would give a task far more of these rows than it can sort.
_ROWS_PER_TASK = 200_000


def apply_by_owner(
    rows: DataFrame, owner_col: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `rows`, repartitioning large inputs by `owner_col` first.

    The transform must never combine rows with different owners. Owners with too many rows for one task skip the
    repartition and rely on the transform's own shuffles, which use the full keys.
    """
    if not is_large(rows):
        return transform(rows)
    hot_keys = HotKeys.find(rows, [owner_col])
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        hot_keys.n_rows // _ROWS_PER_TASK,
    )
    colocated = transform(
        rows.filter(~hot_keys.is_hot).repartition(n_partitions, owner_col)
    )
    return (
        colocated.unionByName(transform(rows.filter(hot_keys.is_hot)))
        if hot_keys
        else colocated
    )


def is_large(*dfs: DataFrame) -> bool:
    """Return whether the estimated source size justifies an extra pass over the keys to shrink a shuffle."""
    plan_leaves = (df._jdf.queryExecution().analyzed().collectLeaves() for df in dfs)
    sources = (leaves.apply(i) for leaves in plan_leaves for i in range(leaves.size()))
    return (
        sum(int(str(source.stats().sizeInBytes())) for source in sources)
        > _SMALL_INPUT_BYTES
    )
