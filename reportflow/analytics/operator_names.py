"""Entity resolution for operator names, based on renames, acquisitions and fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    unix_date,
    when,
)

from reportflow.functions.dates import production_year
from reportflow.functions.text import normalize_name
from reportflow.operators.chains import connected_groups, follow_chains
from reportflow.operators.groups import over_groups, over_small_groups
from reportflow.schemas import VOLUME_TOTAL_TYPE
from reportflow.session import materialize

_DIGEST_LENGTH = 64


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each renamed operator to its ``current_name``, or set ``in_loop`` on a cycle.

    If a name has conflicting entries, the latest is used. Undated entries are treated as oldest.
    """
    changed_on = col("changed_on")
    precedence = struct(
        changed_on.isNull().alias("is_undated"),
        (-unix_date(changed_on)).alias("age"),
        "new_name",
    )
    successors = (
        aliases.filter(col("new_name") != col("old_name"))
        .groupBy(col("old_name").alias("node"))
        .agg(F.min(precedence)["new_name"].alias("target"))
    )
    return follow_chains(successors).select(
        col("node").alias("old_name"),
        col("target").alias("current_name"),
        col("hops").cast("int"),
        col("target").isNull().alias("in_loop"),
    )


def totals_by_current_name(production: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sum yearly production by current operator name, pre-aggregating before the alias join."""
    name_lookup = resolve_aliases(aliases).select(
        col("old_name").alias("operator"), "current_name"
    )
    current_operator = coalesce("current_name", "operator").alias("current_operator")
    return (
        production.dropna(subset=["operator", "production_date"])
        .groupBy("source_name", "operator", production_year())
        .agg(count("*").alias("row_count"), F.sum("volume_m3").alias("volume_m3"))
        .join(name_lookup, "operator", "left")
        .groupBy("source_name", current_operator, "production_year")
        .agg(
            count("*").alias("name_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("volume_m3").cast(VOLUME_TOTAL_TYPE).alias("total_volume_m3"),
        )
    )


def spelling_groups(records: DataFrame) -> DataFrame:
    """Cluster operator spellings into connected components, linking those at edit distance 1.

    Exact-match deduplication misses such typos. Each cluster's most frequent spelling is canonical.
    """
    # Use each spelling's lowest row id as its node id, which is cheaper to shuffle than the text.
    spellings = materialize(
        records.groupBy("operator")
        .agg(count("*").alias("row_count"), F.min("row_id").alias("node"))
        .groupBy(normalize_name(col("operator")).alias("spelling"))
        .agg(F.sum("row_count").alias("row_count"), F.min("node").alias("node"))
    ).filter(col("spelling") != "")
    members = spellings.join(
        connected_groups(_single_edit_links(spellings)), "node", "left"
    )
    members = members.withColumn("root", coalesce("root", "node"))
    most_frequent = F.min(struct((-col("row_count")).alias("rank"), "spelling"))
    grouped = over_groups(
        members, ["root"], {"main": most_frequent, "group_size": count("*")}
    )
    main_spelling = col("main.spelling").alias("main_spelling")
    return grouped.select("spelling", "row_count", main_spelling, "group_size")


def _single_edit_links(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings at edit distance 1, and no others.

    Each spelling expands into patterns with one wildcard, either substituted for a character or
    inserted. Two spellings are one edit apart if and only if they share a pattern. Linking each to
    the pattern's lowest node id therefore suffices, with one edge per spelling instead of per pair.
    """
    text = col("spelling")
    pos = col("at")
    width = col("width")
    remainder = col("rest")
    # Hash long patterns so shuffle size is linear, not quadratic, in the spelling's length.
    pattern_key = when(length(remainder) < _DIGEST_LENGTH, remainder).otherwise(
        sha2(remainder, 256)
    )
    # Repartition first: Spark sizes tasks by their input, but each row explodes into dozens.
    num_partitions = int(
        spellings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    patterns = (
        spellings.repartition(num_partitions, "node")
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), length(text) - width)))
        .withColumn("rest", concat(left(text, pos), substr(text, pos + width + 1)))
        .select("node", pos, pattern_key.alias("rest"))
    )
    # The number of spellings per pattern is bounded by the alphabet size, so groups stay small.
    edges = over_small_groups(patterns, ["rest", "at"], {"target": F.min("node")})
    return edges.select("node", "target")
