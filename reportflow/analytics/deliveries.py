"""Reports on delivered files: duplicate deliveries and data quality per publisher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, struct, when

from reportflow.functions.numbers import error_rate
from reportflow.operators.groups import over_groups
from reportflow.schemas import STAGES, SUCCESS
from reportflow.session import materialize


def find_duplicate_deliveries(workbooks: DataFrame) -> DataFrame:
    """Match each file to the first delivery with identical content, regardless of file name.

    The content is read once, and only its hash is materialized and shuffled.
    """
    digests = materialize(
        workbooks.filter(col("content").isNotNull()).select(
            "doc_id", "delivered_at", sha2("content", 256).alias("content_sha256")
        )
    )
    duplicate_aggs = {
        "first": F.min(struct("delivered_at", "doc_id")),
        "copy_count": count("*"),
    }
    return over_groups(digests, ["content_sha256"], duplicate_aggs).select(
        "doc_id",
        "content_sha256",
        col("first.doc_id").alias("first_doc_id"),
        "copy_count",
        (col("doc_id") != col("first.doc_id")).alias("is_repeat"),
    )


def publisher_scorecard(outcomes: DataFrame) -> DataFrame:
    """Summarize the ``outcomes`` of a ``WorkbookReview`` per source and publisher."""
    succeeded = col("status") == SUCCESS
    rows_rejected = F.sum("rows_rejected")
    return outcomes.groupBy("source_name", "publisher").agg(
        count("*").alias("delivery_count"),
        *(count_if(col("failed_stage") == s).alias(f"{s}_failures") for s in STAGES),
        error_rate(rows_rejected, rows_rejected + F.sum("rows_loaded")).alias(
            "error_rate"
        ),
        F.max(when(succeeded, col("delivered_at"))).alias("last_good_delivery_at"),
    )
