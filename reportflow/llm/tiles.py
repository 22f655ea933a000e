"""Salt tiles to split the host-visitor cross join into partitions of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

PARTS = ("host_part", "visitor_part")


def split_tiles(df: DataFrame, hash_key: Column) -> DataFrame:
    """Add the ``PARTS`` salt columns so each host-visitor pair in a tile is compared exactly once.

    ``df`` must have ``is_host`` and the per-tile partition counts ``host_parts`` and
    ``visitor_parts``. Each row is hashed to one partition on its own side and replicated across
    all partitions of the other side.
    """

    def select_by_side(host_col: str, visitor_col: str) -> Column:
        return when(col("is_host"), col(host_col)).otherwise(col(visitor_col))

    return (
        df.withColumn(
            "own",
            pmod(xxhash64(hash_key), select_by_side("host_parts", "visitor_parts")),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), select_by_side("visitor_parts", "host_parts") - 1)
            ),
        )
        .withColumns(
            dict(
                zip(
                    PARTS,
                    (select_by_side("own", "other"), select_by_side("other", "own")),
                )
            )
        )
        .drop("own", "other", "host_parts", "visitor_parts")
    )
