"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last return documents. ``run_pipeline`` materializes each result to shared storage,
so losing an executor only recomputes part of one stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from reportflow.llm.columns import null_to_empty
from reportflow.llm.datasets import read_table
from reportflow.llm.jaccard import drop_near_duplicates
from reportflow.llm.mixing import SourceMixer
from reportflow.llm.packing import pack_pieces, tokenize_pieces
from reportflow.llm.pii import fit_pii
from reportflow.llm.queries import MIX_MAX_REPEATS, MIX_SHARE, MIX_WEIGHTS
from reportflow.llm.toxicity import fit_toxicity
from reportflow.session import build_session, materialize_as_table

# Each task holds several copies of an Arrow batch off-heap, and Spark's default size is 64 MB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "2m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers, unless the session already sets a size."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Blank texts and null ids are never clustered."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and adjust ``n_chars`` by the length change. Nulls are preserved."""
    n_chars = col("n_chars")
    text_length = length(null_to_empty("text"))
    masked = fit_pii(docs).redact(docs.withColumn("n_chars", n_chars - text_length))
    return masked.withColumn("n_chars", n_chars + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to the standard source mix. Null counts as its own source."""
    mixer = SourceMixer(docs)
    return mixer.mix(mixer.cycled_weights(MIX_WEIGHTS), MIX_SHARE, MIX_MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including repeats. A null or empty text yields one EOS token.

    ``packing.assemble_sequences`` combines the result into one row per sequence.
    """
    configure_arrow_batch_size(spark)
    return pack_pieces(tokenize_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the placed pieces")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data).write.parquet(arguments.output)
