"""A content-addressed web archive that deduplicates payloads by SHA-256 digest.

The archive is two Parquet tables. ``heads`` has the exact header bytes of every record and the
digest of its payload; ``payloads`` has one row per digest. Joining them restores each record byte
for byte, and header queries never read payloads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    lower,
    raise_error,
    regexp_substr,
    sha2,
    when,
)

from reportflow.llm.warc import header_field, record_bytes
from reportflow.operators.joins import broadcast_if_small
from reportflow.session import materialize_as_table


class ContentArchive:
    """An archive stored under ``path``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._heads = f"{path}/heads"
        self._payloads = f"{path}/payloads"

    def write(self, records: DataFrame) -> "ContentArchive":
        """Write rows of ``head`` and ``payload`` to a new archive. Fails if it already exists.

        Payloads that share a digest are compared byte for byte before deduplication. A null
        payload is not stored, and uses the SHA-256 digest declared in its header, if any.
        Duplicate records are all kept. Other columns are ignored.
        """
        head = col("head")
        payload = col("payload")
        digest = sha2("payload", 256)
        header_digest = lower(header_field(head, "WARC-Payload-Digest"))
        header_digest = regexp_substr(header_digest, lit("(?<=^sha256:)[0-9a-f]{64}$"))
        heads = records.select(
            head,
            coalesce(digest, header_digest).alias("digest"),
            payload.isNotNull().alias("is_stored"),
        )
        heads.write.parquet(self._heads, compression="zstd")

        # Only duplicate payloads need to be shuffled.
        counts = self.heads().filter("is_stored").groupBy("digest").count()
        duplicates = broadcast_if_small(
            materialize_as_table(counts.filter("count > 1").select("digest"))
        )
        payloads = records.filter(payload.isNotNull()).select(
            digest.alias("digest"), payload
        )
        validated = _validate_payload(
            F.min(payload), F.min(payload) == F.max(payload), "is not unique"
        )
        deduped = (
            payloads.join(duplicates, "digest", "left_semi")
            .groupBy("digest")
            .agg(validated)
        )
        distinct = payloads.join(duplicates, "digest", "left_anti").union(deduped)
        distinct.write.option("parquet.block.size", 16 * 2**20).parquet(
            self._payloads, compression="zstd"
        )
        return self

    def heads(self) -> DataFrame:
        """Read ``head``, ``digest`` and ``is_stored`` (whether the record included its payload)."""
        schema = "head binary, digest string, is_stored boolean"
        return self.spark.read.schema(schema).parquet(self._heads)

    def payloads(self) -> DataFrame:
        """Read ``digest`` and ``payload``. Reading a payload fails on a digest mismatch."""
        stored = self.spark.read.schema("digest string, payload binary").parquet(
            self._payloads
        )
        digest_matches = sha2("payload", 256) == col("digest")
        return stored.select(
            "digest", _validate_payload(col("payload"), digest_matches, "is damaged")
        )

    def read(self) -> DataFrame:
        """Read each record's ``head``, ``digest``, verified ``payload`` and raw ``record`` bytes.

        Reading fails if a stored payload is missing. A heavily duplicated payload skews the join;
        adaptive query execution can split it because both sides are direct table scans.
        """
        head, payload = col("head"), col("payload")
        is_complete = payload.isNotNull() | ~col("is_stored")
        joined = self.heads().join(self.payloads(), "digest", "left")
        records = joined.select(
            head, "digest", _validate_payload(payload, is_complete, "is missing")
        )
        return records.withColumn("record", record_bytes(head, payload))


def _validate_payload(payload: Column, is_valid: Column, reason: str) -> Column:
    message = format_string(f"The payload with digest %s {reason}.", "digest")
    return when(is_valid, payload).otherwise(raise_error(message)).alias("payload")
