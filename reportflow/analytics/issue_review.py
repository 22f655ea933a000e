"""Helpers for triaging the issue log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    row_number,
    sha2,
)

from reportflow.operators.issues import recover_records
from reportflow.schemas import RECORD_KEY


def find_recurring_issues(issues: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find unresolved invalid records that recur in at least ``min_runs`` runs."""
    return (
        recover_records(issues.filter(col("run_id").isNotNull()))
        .filter("is_parsed")
        .groupBy("source_name", "issue_type", *RECORD_KEY)
        .agg(
            count_distinct("run_id").alias("run_count"),
            count("*").alias("issue_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .filter(col("run_count") >= min_runs)
    )


def sample_by_type(
    issues: DataFrame, sample_size: int = 50, seed: str = "review"
) -> DataFrame:
    """Sample ``sample_size`` issues per type, ranked by a hash of ``seed`` and the issue id.

    Sampling is deterministic, and a larger sample is a superset of any smaller one. Spark applies
    the rank limit before the shuffle, so no task receives all rows of a type.
    """
    sample_hash = sha2(concat(lit(f"{seed}:"), "issue_id"), 256)
    window = Window.partitionBy("issue_type").orderBy("draw")
    type_sizes = issues.groupBy("issue_type").agg(count("*").alias("type_size"))
    return (
        issues.withColumn("draw", sample_hash)
        .withColumn("sample_rank", row_number().over(window))
        .filter(col("sample_rank") <= sample_size)
        .join(type_sizes, "issue_type")
        .select(
            "issue_type",
            "sample_rank",
            "issue_id",
            "run_id",
            "source_name",
            "type_size",
        )
    )
