"""Skew-safe row numbering, lookback windows and running aggregates over ordered groups.

A standard window processes each group in a single task, and one source or publisher can account
for a large share of a table. These functions split large groups into bounded slices, evaluate the
window per slice, and carry over only the state that the next slice needs.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode_outer,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from reportflow.operators.groups import TASK_ROWS, find_large_groups
from reportflow.operators.joins import join_lookup
from reportflow.session import materialize

SLICE_ROWS = TASK_ROWS
RANGES_PER_TASK = 4


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its row count."""

    rows: DataFrame
    size: int

    def as_ids(self, name: str, first: int = 1) -> DataFrame:
        """Replace ``position`` with a sequential ID column starting at ``first``."""
        return self.rows.withColumn(name, col("position") + first).drop("position")


def number_rows(rows: DataFrame, order_cols: Sequence[str]) -> NumberedRows:
    """Assign each row a consecutive, zero-based ``position`` ordered by ``order_cols``.

    ``order_cols`` must uniquely identify a row. Rows are range-partitioned, sorted and numbered per
    partition; only one count per partition is collected to compute the global offsets.
    Range boundaries are sampled, so the sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"_part": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_tick"), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 0)
    row_count = 0
    for partition_id, min_id, count in stats:
        offsets[partition_id] = row_count - min_id
        row_count += count
    offset = get(_int_array_literal(offsets), "_part")
    numbered = sorted_df.withColumn("position", col("_tick") + offset)
    return NumberedRows(numbered.drop("_part", "_tick"), row_count)


def with_offsets(
    rows: DataFrame, key: str, **sizes: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum, ordered by ``key``, for each named expression in ``sizes``.

    Also returns the total of each expression. ``key`` must be a unique integer column. The input
    is scanned three times, so it should be materialized. To avoid a global sort, rows are bucketed
    into quantile ranges and one row of sums is collected per range.
    """
    n_ranges = RANGES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = rows.approxQuantile(
        key, [n / n_ranges for n in range(1, n_ranges)], 0.25 / n_ranges
    )
    bounds = [min(int(quantile), 2**63 - 1) for quantile in quantiles]

    def binary_search_step(index: Column, step: Column) -> Column:
        should_advance = get(_int_array_literal(bounds), index + step - 1) <= col(key)
        return when(should_advance, index + step).otherwise(index)

    steps = lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    bucketed = rows.withColumn("_range", F.aggregate(steps, lit(0), binary_search_step))
    sums = bucketed.groupBy("_range").agg(
        *(F.sum(size).alias(n) for n, size in sizes.items())
    )
    by_range = {row["_range"]: row for row in sums.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets, totals = {}, {}
    for name, size in sizes.items():
        range_sums = (
            by_range[n][name] if n in by_range else 0 for n in range(len(bounds) + 1)
        )
        *starts, totals[name] = accumulate(range_sums, initial=0)
        offsets[name] = (
            get(_int_array_literal(starts), "_range") + F.sum(size).over(window) - size
        )
    return bucketed.withColumns(offsets).drop("_range"), totals


def number_stored_rows(rows: DataFrame, key: str) -> NumberedRows:
    """Number rows by a unique integer key, like ``number_rows`` but without rematerializing."""
    numbered, totals = with_offsets(rows, key, position=lit(1))
    return NumberedRows(numbered, totals["position"])


def with_lookback_columns(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend on at most ``lookback`` preceding rows of the group.

    ``columns`` is called with the ordered window spec. The last ``lookback`` rows of each slice are
    replicated into the next slice as overlap, then dropped once the window is evaluated.
    """
    position = col("position")
    slice_id = explode_outer(
        sequence(_slice_index(position), _slice_index(position + lookback))
    )
    window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    return (
        _add_large_group_positions(rows, group_cols, order_cols)
        .withColumn("slice", slice_id)
        .withColumns(dict(columns(window)))
        .filter(col("slice").eqNullSafe(_slice_index(position)))
        .drop("slice", "position")
    )


def with_slices(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the ``slice`` column required by ``running``. It is null for unsplit groups."""
    numbered = _add_large_group_positions(rows, group_cols, order_cols)
    return numbered.withColumn("slice", _slice_index(col("position"))).drop("position")


class AggregateSpec(NamedTuple):
    """An input expression, its aggregate function, and a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> AggregateSpec:
    """Return a spec for the sum of ``value``, which is 0 for an empty frame."""
    return AggregateSpec(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def max_aggregate(value: Column) -> AggregateSpec:
    """Return a spec for the maximum of ``value``, ignoring nulls."""
    return AggregateSpec(value, F.max, greatest)


def lowest(value: Column) -> AggregateSpec:
    """Return a spec for the minimum of ``value``, ignoring nulls."""
    return AggregateSpec(value, F.min, least)


def running(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    before: Mapping[str, AggregateSpec] | None = None,
    after: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add running aggregates over the group's rows strictly ``before`` and ``after`` each row.

    ``rows`` must have non-null group columns and a ``slice`` column that is non-decreasing along
    ``order_cols`` and splits each group into bounded slices, or is null throughout a small group.
    Slices remain valid after filtering.
    """
    slice_keys = [*group_cols, "slice"]
    partial_aggs, carry_exprs, results = [], [], {}
    for specs, direction in ((before, asc), (after, desc)):
        within_slice = _preceding_rows_window(
            slice_keys, [direction(name) for name in order_cols]
        )
        across_slices = _preceding_rows_window(group_cols, [direction("slice")])
        for name, (value, aggregate, combine) in (specs or {}).items():
            carry_col = f"_carried_{name}"
            partial_aggs.append(aggregate(value).alias(carry_col))
            carry_exprs.append(
                aggregate(col(carry_col)).over(across_slices).alias(carry_col)
            )
            results[name] = combine(aggregate(value).over(within_slice), col(carry_col))
    slices = rows.filter("slice IS NOT NULL").groupBy(*slice_keys).agg(*partial_aggs)
    joined = rows.join(slices.select(*slice_keys, *carry_exprs), slice_keys, "left")
    return joined.withColumns(results).select(*rows.columns, *results)


def _add_large_group_positions(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a ``position`` column that is populated only for groups large enough to need slicing."""
    large_groups = find_large_groups(rows, group_cols, SLICE_ROWS)
    unnumbered = rows.withColumn("position", lit(None).cast("long"))
    if large_groups is None:
        return unnumbered
    numbered = number_rows(
        join_lookup(rows, large_groups, group_cols, "left_semi"),
        [*group_cols, *order_cols],
    )
    return join_lookup(unnumbered, large_groups, group_cols, "left_anti").unionByName(
        numbered.rows
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _int_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _slice_index(position: Column) -> Column:
    return floor(position / SLICE_ROWS)
