"""Mix the sources of a corpus to target weights, without sorting or shuffling any text.

Every document has a deterministic hash. A source's token budget is met by sampling the documents
whose hash is at most a threshold. To find the threshold, tokens are summed by source and hash
prefix. Cumulative sums over those buckets identify the one that exhausts the budget, and only that
bucket is split further. Samples are *nested*: a smaller budget selects a subset of a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reportflow.llm.columns import unwrap_row, word_count
from reportflow.operators.joins import join_lookup, broadcast_if_small
from reportflow.operators.ordering import number_rows
from reportflow.session import materialize_as_table

_HASH_BITS = 60
_BUCKET_BITS = 12


class SourceMixer:
    """Computes document sizes and hashes once, for reuse across any number of mixes.

    Document size defaults to the word count (0 for a null text) and can be overridden by ``size``.
    A null source is treated as a regular source. Rows with the same id and text share a hash, so
    they are included or excluded together. Null ids need no special handling.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        size = (
            word_count(text_col)
            if size is None
            else coalesce(size.cast("long"), lit(0))
        )
        doc_hash = xxhash64(lit(seed), id_col, text_col)
        self._rows = docs.select(
            struct("*").alias("row"),
            col(source_col).alias("source"),
            size.alias("size"),
            shiftrightunsigned(doc_hash, 64 - _HASH_BITS).alias("hash"),
        )
        self._measures = materialize_as_table(self._rows.drop("row"))
        self.sources = materialize_as_table(
            self._measures.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def cycled_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign the weights in ``cycle`` round-robin to sources in code point order, null last."""
        names = self.sources.select("source", isnull("source").alias("is_null"))
        cycle_index = (col("position") % len(cycle)).cast("int")
        weight = get(lit([float(weight) for weight in cycle]), cycle_index)
        ranked = number_rows(names, ["is_null", "source"]).rows
        return ranked.select("source", weight.alias("weight"))

    def targets(
        self, weights: DataFrame, share: float, max_repeats: float
    ) -> DataFrame:
        """Return each ``source`` with its ``source_size`` and ``target`` size.

        A total of ``share`` times the corpus size is allocated in proportion to ``weight``. Each
        source is capped at ``max_repeats`` times its size, and the excess is redistributed by
        weight until no source exceeds its cap. Sources without a positive weight get a target of
        0, and multiple weights for one source are summed.
        """
        weight = col("weight")
        cap = col("source_size") * float(max_repeats)
        weights = (
            weights.filter(weight > 0)
            .groupBy("source")
            .agg(F.sum(weight).alias("weight"))
        )
        sources = materialize_as_table(
            join_lookup(self.sources, weights, ["source"]).fillna({"weight": 0})
        )
        scale, prev_num_capped = 0.0, -1
        while True:
            is_capped = (weight > 0) & (cap <= scale * weight)
            total, num_capped, capped_size, uncapped_weight = (
                value or 0
                for value in sources.agg(
                    F.sum("source_size"),
                    count_if(is_capped),
                    F.sum(when(is_capped, cap)),
                    F.sum(when(~is_capped, weight.cast("double"))),
                ).first()
            )
            if num_capped <= prev_num_capped or not uncapped_weight:
                break
            scale = (share * total - capped_size) / uncapped_weight
            prev_num_capped = num_capped
        target = least(cap, scale * weight)
        return sources.select("source", "source_size", target.alias("target"))

    def thresholds(self, budgets: DataFrame) -> DataFrame:
        """Add the hash ``threshold`` that best matches each row's ``source`` and ``budget``.

        A source may have any number of budgets. If the source is large enough, the total size of
        the documents with a hash up to the threshold is within half a document of the budget.
        """
        bucket = col("bucket")
        tokens = col("tokens")
        remaining = col("left")
        requested = join_lookup(
            budgets.select("source", "budget").distinct(), self.sources, ["source"]
        )
        is_partial = (col("budget") > 0) & (col("budget") < col("source_size"))
        all_or_none = when(col("budget") > 0, 2**_HASH_BITS).otherwise(-1)
        resolved = requested.filter(~is_partial | is_partial.isNull()).select(
            "source", "budget", all_or_none
        )
        pending = materialize_as_table(
            requested.filter(is_partial).selectExpr(
                "source", "budget", "budget AS left", "0L AS prefix"
            )
        )
        window = Window.partitionBy("source", "budget").orderBy("bucket")
        for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            if pending.isEmpty():
                break
            rows = self._measures.filter("size > 0").withColumns(
                {
                    "bucket": shiftright("hash", shift),
                    "prefix": shiftright("hash", shift + _BUCKET_BITS),
                }
            )
            boundaries = materialize_as_table(
                join_lookup(
                    rows, broadcast_if_small(pending), ["source", "prefix"], "inner"
                )
                .groupBy("source", "budget", "left", "bucket")
                .agg(
                    F.sum("size").alias("tokens"),
                    F.min("hash").alias("low"),
                    F.max("hash").alias("high"),
                )
                .withColumn("left", remaining - (F.sum(tokens).over(window) - tokens))
                .filter((remaining > 0) & (remaining <= tokens))
            )
            nearest_threshold = col("low") - (2 * remaining < tokens).cast("long")
            converged = boundaries.filter("low = high")
            resolved = resolved.union(
                converged.select("source", "budget", nearest_threshold)
            )
            pending = boundaries.filter("low < high").select(
                "source", "budget", remaining, bucket.alias("prefix")
            )
        return join_lookup(
            budgets,
            resolved.toDF("source", "budget", "threshold"),
            ["source", "budget"],
        )

    def plan(
        self, weights: DataFrame, share: float = 1.0, max_repeats: float = 1.0
    ) -> DataFrame:
        """Return the documents with ``size``, ``source_size``, ``target`` and ``copies`` added.

        Each source contributes as many full epochs as fit its target, then a partial epoch up to
        a hash threshold. Existing columns with these four names are replaced.
        """
        added_cols = ("size", "source_size", "target", "copies")
        return unwrap_row(
            self._planned(weights, share, max_repeats), {n: col(n) for n in added_cols}
        )

    def mix(
        self, weights: DataFrame, share: float = 1.0, max_repeats: float = 1.0
    ) -> DataFrame:
        """Return the documents unchanged, each repeated ``copies`` times according to ``plan``."""
        planned = self._planned(weights, share, max_repeats)
        return planned.select(inline(array_repeat("row", col("copies"))))

    def _planned(
        self, weights: DataFrame, share: float, max_repeats: float
    ) -> DataFrame:
        size = col("source_size")
        target = col("target")
        last_epoch = coalesce(floor(try_divide(target, size)), lit(0))
        epochs = self.targets(weights, share, max_repeats).withColumn(
            "earlier", explode(sequence(lit(0), last_epoch))
        )
        budgets = epochs.withColumn("budget", target - col("earlier") * size)
        source_thresholds = materialize_as_table(
            self.thresholds(budgets)
            .groupBy("source", "source_size", "target")
            .agg(collect_list("threshold").alias("thresholds"))
        )
        copies = F.size(
            F.filter("thresholds", lambda threshold: col("hash") <= threshold)
        )
        joined = join_lookup(
            self._rows, broadcast_if_small(source_thresholds), ["source"]
        )
        return joined.withColumn("copies", copies)
