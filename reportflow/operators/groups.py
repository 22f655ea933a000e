"""Skew-aware group operations, for data where one group may hold a large share of the rows.

A window is the cheapest plan, but it sends each group to a single task. Groups are therefore
counted first, with partial aggregation before the shuffle. The many small groups then use a window,
and only the few large ones use a more expensive plan that keeps them distributed across tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reportflow.operators.joins import join_lookup, broadcast_if_fits, broadcast_bytes
from reportflow.session import materialize

# Maximum rows from a single group assigned to one task.
TASK_ROWS = 20_000
# Target rows per partition when a task processes many small groups.
PARTITION_ROWS = 8 * TASK_ROWS


def column_sums(rows: DataFrame, *exprs: Column) -> list[int]:
    """Sum each expression in a single pass without a shuffle. Sums are 0 for empty input."""
    names = [f"sum_{n}" for n in range(len(exprs))]
    observation = Observation()
    observed_df = (
        rows.select(*exprs)
        .toDF(*names)
        .observe(observation, *(F.sum(n).alias(n) for n in names))
    )
    observed_df.write.format("noop").mode("append").save()
    return [observation.get[name] or 0 for name in names]


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int, **aggregates: Column
) -> DataFrame | None:
    """Return the keys and ``aggregates`` of groups over ``max_rows``, or None if there are none."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups_df = rows.groupBy(*keys).agg(count("*").alias("_size"), *agg_exprs)
    large_groups_df = groups_df.filter(col("_size") > max_rows).drop("_size")
    observation = Observation()
    large_groups_df = materialize(
        large_groups_df.observe(
            observation, broadcast_bytes(large_groups_df).alias("bytes")
        )
    )
    return (
        broadcast_if_fits(large_groups_df, size_bytes)
        if (size_bytes := observation.get["bytes"])
        else None
    )


def estimate_task_count(row_count: int) -> int:
    """Estimate tasks from the row count, as shuffle size understates highly compressible data."""
    return row_count // PARTITION_ROWS + 1


def apply_by_scope(
    rows: DataFrame,
    scope_cols: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a per-key transformation where each key belongs to a single scope, such as a batch.

    Small scopes are repartitioned by ``scope_cols``, so ``transform_small`` needs no further shuffle.
    Rows in a scope repeat the same names, so they compress far better than when partitioned by key.
    ``transform_large`` receives the rows of the remaining scopes, still distributed across tasks.
    """
    num_partitions = estimate_task_count(rows.count())
    large_scopes_df = find_large_groups(rows, scope_cols, TASK_ROWS)
    if large_scopes_df is None:
        return transform_small(rows.repartition(num_partitions, *scope_cols))
    small_result_df = transform_small(
        join_lookup(rows, large_scopes_df, scope_cols, "left_anti").repartition(
            num_partitions, *scope_cols
        )
    )
    return small_result_df.unionByName(
        transform_large(join_lookup(rows, large_scopes_df, scope_cols, "left_semi"))
    )


def over_small_groups(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group ``aggregates`` to each row using a window. Each group must fit in one task."""
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    max_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add group ``aggregates`` to each row, for groups of any size. Null keys form a group.

    Aggregates of large groups are computed separately and joined back to avoid shuffling their rows.
    """
    large_groups_df = find_large_groups(rows, keys, max_rows, **aggregates)
    if large_groups_df is None:
        return over_small_groups(rows, keys, aggregates)
    small_result_df = over_small_groups(
        join_lookup(rows, large_groups_df, keys, "left_anti"), keys, aggregates
    )
    return small_result_df.unionByName(
        join_lookup(rows, large_groups_df, keys, "inner")
    )
