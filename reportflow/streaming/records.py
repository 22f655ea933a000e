"""Streaming validation and aggregation of raw records. ``batches`` is always a static DataFrame."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit

from reportflow.functions.dates import production_year
from reportflow.functions.numbers import ratio
from reportflow.operators.conform import conform, filter_valid_rows
from reportflow.operators.groups import apply_by_scope, over_groups, over_small_groups
from reportflow.operators.joins import join_lookup, broadcast_if_small
from reportflow.operators.validation import (
    check_rows,
    is_rejected,
    rejected_rows,
    select_valid_rows,
)
from reportflow.schemas import (
    PRODUCTION,
    RECORD_KEY,
    VOLUME_TYPE,
    VOLUME_TOTAL_TYPE,
    Table,
)
from reportflow.session import materialize
from reportflow.streaming.revisions import accepted_revisions
from reportflow.streaming.sinks import KeyedTable, process_available_batches, start

DAILY_ERROR_RATES = Table.plain(
    "daily_error_rates",
    source_name="string",
    submitted_day="date",
    rows_received="bigint",
    rows_rejected="bigint",
    error_rate="double",
)
# ``anchor`` is the row ID with which a key was first seen. It acts as a stable surrogate key.
SEEN_KEYS = Table.plain(
    "seen_keys",
    batch_id="bigint",
    **dict.fromkeys(RECORD_KEY, "string"),
    anchor="bigint",
    first_row_id="bigint",
    copy_count="bigint",
)
REPEATED_KEYS = Table.plain(
    "repeated_keys", anchor="bigint", first_row_id="bigint", copy_count="bigint"
)
FLAGGED_ROWS = Table.plain(
    "flagged_rows", row_id="bigint", batch_id="bigint", anchor="bigint"
)
CURRENT_RECORDS = Table.plain(
    "current_records",
    source_name="string",
    field_name="string",
    operator="string",
    production_date="date",
    submitted_at="timestamp_ntz",
    row_id="bigint",
    volume_m3=VOLUME_TYPE,
)
YEARLY_TOTALS = Table.plain(
    "yearly_totals",
    source_name="string",
    production_year="int",
    key_count="bigint",
    total_volume_m3=VOLUME_TOTAL_TYPE,
)


class RoutedRecords(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame


def route_records(records: DataFrame, batches: DataFrame, root: str) -> RoutedRecords:
    """Append typed valid records to the accepted table and raw invalid records to the quarantine.

    The duplicate check spans multiple rows, so it is left to ``flag_duplicates``. Spark's file
    sink guarantees exactly-once writes.
    """
    spark = records.sparkSession
    validated = check_rows(records, batches)
    outputs = RoutedRecords(
        select_valid_rows(validated), rejected_rows(validated)
    )._asdict()
    queries = [
        start(
            df.writeStream.format("parquet").option("path", f"{root}/{name}"),
            root,
            name,
        )
        for name, df in outputs.items()
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return RoutedRecords._make(
        spark.read.schema(df.schema).parquet(f"{root}/{name}")
        for name, df in outputs.items()
    )


def track_daily_error_rates(
    records: DataFrame, batches: DataFrame, root: str
) -> DataFrame:
    """Upsert the error rate per source and submission date, and return the table."""
    key = ("source_name", "submitted_day")
    table = KeyedTable(records.sparkSession, root, DAILY_ERROR_RATES, key)
    daily_rates = (
        check_rows(records, batches)
        .withColumn("submitted_day", col("submitted_at").cast("date"))
        .groupBy(*key)
        .agg(
            count("*").alias("rows_received"),
            count_if(is_rejected()).alias("rows_rejected"),
        )
        .withColumn("error_rate", ratio(col("rows_rejected"), col("rows_received")))
    )
    process_available_batches(daily_rates, root, DAILY_ERROR_RATES.name, table.upsert)
    return table.read()


def flag_duplicates(records: DataFrame, root: str) -> DataFrame:
    """Track and return the rows whose key occurs more than once within their ``batch_id``.

    The first occurrence is flagged once a duplicate arrives. State holds one row per key, and
    flagged rows reference their key's count, so further duplicates need not update those rows.
    """
    spark = records.sparkSession
    key = ["batch_id", *RECORD_KEY]
    seen_keys = KeyedTable(spark, root, SEEN_KEYS, key)
    duplicate_keys = KeyedTable(spark, root, REPEATED_KEYS, ["anchor"])
    flagged_rows = KeyedTable(spark, root, FLAGGED_ROWS, ["row_id"])

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with_counts = materialize(_add_key_counts(batch_df, key))
        is_min_row_id = col("row_id").eqNullSafe(col("lowest"))
        existing_keys = materialize(
            seen_keys.before(epoch_id, with_counts.filter(is_min_row_id))
        )
        merged = join_lookup(
            with_counts, broadcast_if_small(existing_keys), key
        ).withColumns(
            {
                "anchor": coalesce("anchor", "lowest"),
                "first_row_id": least("first_row_id", "lowest"),
                "copy_count": coalesce("copy_count", lit(0)) + col("new"),
            }
        )
        duplicates = materialize(merged.filter(col("copy_count") > 1).drop(*RECORD_KEY))
        key_updates = duplicates.filter(is_min_row_id)
        anchor_rows = key_updates.select(
            col("anchor").alias("row_id"), "batch_id", "anchor"
        )
        non_anchor_rows = duplicates.filter("row_id <> anchor").select(
            anchor_rows.columns
        )
        duplicate_keys.upsert(key_updates, epoch_id)
        flagged_rows.upsert(anchor_rows.union(non_anchor_rows), epoch_id)
        seen_keys.upsert(merged.filter(is_min_row_id), epoch_id)

    process_available_batches(
        records.select("row_id", *key), root, FLAGGED_ROWS.name, process_batch
    )
    return join_lookup(
        flagged_rows.read(), duplicate_keys.read(), ["anchor"], "inner"
    ).drop("anchor")


def track_yearly_totals(records: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Upsert each key's latest revision, then update and return the yearly totals.

    Totals are updated incrementally by the delta between a key's new and previous volume. The
    previous volume comes from the state store, so the cost of a micro-batch scales with its size
    and the current records table only needs appends.
    """
    spark = records.sparkSession
    record_key = ("source_name", *RECORD_KEY)
    totals_key = ("source_name", "production_year")
    current_records = KeyedTable(spark, root, CURRENT_RECORDS, record_key)
    totals = KeyedTable(spark, root, YEARLY_TOTALS, totals_key)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        revisions = materialize(batch_df)
        deltas = materialize(
            revisions.groupBy("source_name", production_year()).agg(
                count_if(col("replaced_m3").isNull()).alias("key_count"),
                expr("sum(volume_m3 - coalesce(replaced_m3, 0)) AS total_volume_m3"),
            )
        )
        current_records.upsert(revisions, epoch_id)
        sums = (F.sum(name).alias(name) for name in ("key_count", "total_volume_m3"))
        totals.upsert(
            totals.before(epoch_id, deltas)
            .union(deltas)
            .groupBy(*totals_key)
            .agg(*sums),
            epoch_id,
        )

    valid_records = filter_valid_rows(
        conform(select_valid_rows(check_rows(records, batches)), PRODUCTION)
    )
    process_available_batches(
        accepted_revisions(valid_records), root, YEARLY_TOTALS.name, process_batch
    )
    return totals.read()


def _add_key_counts(batch_df: DataFrame, key: list[str]) -> DataFrame:
    """Add each key's minimum row ID (``lowest``) and row count (``new``) within the micro-batch."""
    aggregates = {"lowest": F.min("row_id"), "new": count("*")}
    return apply_by_scope(
        batch_df,
        ["batch_id"],
        partial(over_small_groups, keys=key, aggregates=aggregates),
        partial(over_groups, keys=key, aggregates=aggregates),
    )
