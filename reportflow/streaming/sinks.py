"""Helpers for running ``availableNow`` streaming queries and upserting into keyed tables."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reportflow.operators.joins import join_lookup
from reportflow.schemas import Field, Table
from reportflow.session import is_local
from reportflow.sources.tables import StoredTable

# Number of micro-batches between compactions, which remove superseded rows from a keyed table.
COMPACT_EVERY = 50

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def start(writer: DataStreamWriter, root: str, name: str) -> StreamingQuery:
    """Start a checkpointed query that stops after processing all currently available data."""
    checkpoint = f"{root}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def process_available_batches(
    stream: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its epoch ID.

    The last epoch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = (
        _with_isolated_session(stream)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    start(writer, root, name).awaitTermination()


def should_compact(epoch_id: int) -> bool:
    return epoch_id > 0 and epoch_id % COMPACT_EVERY == 0


def _with_isolated_session(stream: DataFrame) -> DataFrame:
    """Rebind the stream to a copy of its session, with streaming defaults for unset configs.

    State is never evicted, so it must be able to outgrow the heap. By default Spark also starts
    a listing task per file in a micro-batch and uses 200 state partitions, all of which a single
    machine would have to commit on every batch. These settings do not affect other queries.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        **ROCKSDB_STATE_SETTINGS,
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = parallelism
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for name, value in (defaults | spark.conf.getAll).items():
        if name not in inherited_conf or (
            inherited_conf[name] != value and spark.conf.isModifiable(name)
        ):
            isolated_session.conf.set(name, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class KeyedTable:
    """A merge-on-read table with one row per ``key``, maintained by streaming upserts.

    An upsert appends the changed rows tagged with their epoch, so its cost scales with the changes
    rather than the table size. Reads return the latest row per key. A replayed epoch appends the
    same rows again, which does not affect read results.
    """

    def __init__(
        self, spark: SparkSession, root: str, definition: Table, key: Sequence[str]
    ):
        self.name = definition.name
        self.key = list(key)
        self.columns = definition.columns
        with_epoch = definition.with_fields(Field("epoch", "bigint"))
        self._table = StoredTable(spark, root, with_epoch).create()

    def read(self) -> DataFrame:
        return self._newest(self._table.read()).drop("epoch")

    def before(self, epoch_id: int, keys: DataFrame) -> DataFrame:
        """Return the latest row written before ``epoch_id`` for each of the distinct ``keys``.

        The leading key column must not be null. Files outside its min/max range in ``keys`` are
        skipped, and keys outside its range in the remaining rows are dropped before the shuffle.
        """
        leading_col = col(self.key[0])

        def in_range_of(df: DataFrame) -> Column:
            return leading_col.between(
                *df.agg(F.min(leading_col), F.max(leading_col)).first()
            )

        prior_rows = self._table.read().filter(
            (col("epoch") < epoch_id) & in_range_of(keys)
        )
        lookup_keys = keys.filter(in_range_of(prior_rows)).select(*self.key)
        matched_rows = join_lookup(prior_rows, lookup_keys, self.key, "left_semi")
        return self._newest(matched_rows).drop("epoch")

    def upsert(self, changes: DataFrame, epoch_id: int) -> None:
        if should_compact(epoch_id):
            compacted = self._newest(self._table.read().filter(col("epoch") < epoch_id))
            self._table.replace(compacted.orderBy(*self.key))
        self._table.append(changes.withColumn("epoch", lit(epoch_id)))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.key]
        latest_values = (max_by(name, "epoch").alias(name) for name in value_columns)
        latest_rows = df.groupBy(*self.key).agg(
            *latest_values, F.max("epoch").alias("epoch")
        )
        return latest_rows.select(*self.columns, "epoch")
