"""Size-limited training samples. Rows are selected by hash, so sampling is deterministic."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, pmod, xxhash64

from reportflow.llm.arrays import offsets, text_chunks
from reportflow.llm.columns import select_id_and_text
from reportflow.llm.features import Features

_HASH_RANGE = 2**62


class SampleBound(NamedTuple):
    """Maximum row count and total text bytes of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 64 * 2**20


def sample_by_hash(
    df: DataFrame, key: Column, total_rows: int, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, in hash order.

    Rows are prefiltered by a hash cutoff estimated from ``total_rows``; otherwise every task would
    send ``sample_size`` rows.
    """
    key_hash = pmod(xxhash64(key), _HASH_RANGE)
    max_hash = min(
        _HASH_RANGE * (2 * sample_size + 100) // max(total_rows, 1), _HASH_RANGE
    )
    return df.filter(key_hash <= max_hash).orderBy(key_hash).limit(sample_size)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[pa.Array], Features],
    bound: SampleBound,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample distinct labelled texts, untruncated, and return ``key``, ``label`` and ``features``.

    Null labels, null ids and labels with no matching document are ignored. Identical texts are
    deduplicated, keeping the highest label.
    """
    texts_df = select_id_and_text(docs, id_col, text_col).withColumn(
        "key", xxhash64("text")
    )
    id_labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    candidates = (
        texts_df.select("id", "key", octet_length("text").alias("bytes"))
        .join(
            id_labels_df.dropna().groupBy("id").agg(F.max("label").alias("label")), "id"
        )
        .filter(col("bytes") <= bound.text_bytes)
        .groupBy("key", "bytes")
        .agg(F.max("label").alias("label"))
        .orderBy("key")
        .limit(bound.rows)
        .toArrow()
    )
    selected = candidates.filter(
        offsets(candidates["bytes"].to_numpy())[1:] <= bound.text_bytes
    )

    def featurize_batches(batches):
        for chunk in text_chunks(batches):
            features = featurize(chunk["text"]).as_lists()
            yield chunk.select(["key", "label"]).append_column("features", features)

    keys_df = broadcast(
        docs.sparkSession.createDataFrame(selected.select(["key", "label"]))
    )
    sample_df = (
        texts_df.drop("id").join(keys_df, "key").dropDuplicates(["key", "label"])
    )
    return sample_df.mapInArrow(
        featurize_batches, "key long, label int, features array<int>"
    )


def collect_sample(
    df: DataFrame, only: np.ndarray | None = None
) -> tuple[Features, np.ndarray]:
    """Collect a sample's features and labels, sorted by key to be independent of partitioning.

    If ``only`` is given, executors send just those feature columns, reindexed from 0.
    """

    def select_features(batches):
        for batch in batches:
            features = (
                Features.from_lists(batch["features"]).restricted(only).as_lists()
            )
            yield batch.select(["key", "label"]).append_column("features", features)

    table = (
        df if only is None else df.mapInArrow(select_features, df.schema)
    ).toArrow()
    order = np.argsort(table["key"].to_numpy())
    rows = [table["features"][i].values.to_numpy() for i in order.tolist()]
    columns = np.concatenate([np.empty(0, np.int32), *rows])
    return (
        Features(columns, offsets([len(row) for row in rows])),
        table["label"].to_numpy()[order],
    )
