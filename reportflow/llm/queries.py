"""Run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from reportflow.llm.columns import assign_fold
from reportflow.llm.content_archive import ContentArchive
from reportflow.llm.datasets import read_table
from reportflow.llm.embedding_dedup import near_duplicate_vectors
from reportflow.llm.jaccard import JaccardJoin
from reportflow.llm.lm_scoring import score_documents
from reportflow.llm.mixing import SourceMixer
from reportflow.llm.packing import pack_pieces, tokenize_pieces
from reportflow.llm.pii import fit_pii
from reportflow.llm.quality import fit_quality
from reportflow.llm.toxicity import fit_toxicity
from reportflow.llm.warc import pages_to_records, records_to_pages
from reportflow.session import new_folder

# Weights are assigned to sources round-robin. The mix targets 1.5x the corpus size, with each
# source contributing at most 2x its own size.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_REPEATS = 2


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group and its keep flag."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model fitted on 80% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=assign_fold("doc_id") == 1
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back and return each record's metadata."""
    records = pages_to_records(read_table(spark, data_dir, "pages"))
    archive = ContentArchive(spark, new_folder(spark, "web-archive")).write(records)
    return records_to_pages(archive.read()).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    plan = mixer.plan(mixer.cycled_weights(MIX_WEIGHTS), MIX_SHARE, MIX_MAX_REPEATS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with 20% of labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(
        fit_quality(docs, _training_labels(spark, data_dir)).score(docs)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("pii_spans", lambda span: span["base"])
    return (
        fit_pii(docs)
        .find(docs)
        .select(
            "doc_id",
            *map(count_spans, ("email", "ip", "card", "phone")),
            sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(col("pii_spans")).alias("spans"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag, with 20% of labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(
        fit_toxicity(docs, _training_labels(spark, data_dir)).score(docs)
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(assign_fold("doc_id") != 0)


def _with_held_out(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", (assign_fold("doc_id") == 0).alias("held_out"), *scores.columns[1:]
    )
