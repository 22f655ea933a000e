"""Join, broadcast and union helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, octet_length, struct

BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    Adaptive query execution only splits a skewed join key if both sides come directly from a
    shuffle, which an aggregate on the same keys does not. The null-safe condition also forces that
    shuffle.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized side of a join, and broadcast it if it is small.

    Spark's own size estimate is unreliable, and it would shuffle the large side before learning
    the actual size.
    """
    return broadcast_if_fits(df, df.agg(broadcast_bytes(df)).first()[0])


def broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the broadcast size of ``df``; 0 only if it is empty."""
    row_bytes = octet_length(struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    return coalesce(F.sum(row_bytes), lit(0))


def broadcast_if_fits(df: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def labelled_union(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's label as ``label_col``."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
