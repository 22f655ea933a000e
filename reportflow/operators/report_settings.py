"""Attach report settings to sheet rows, either as literals or from a settings table."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    xxhash64,
)

from reportflow.operators.groups import column_sums
from reportflow.specs import ReportSpec


@dataclass(frozen=True)
class LiteralSettings:
    """Specs defined in code. They are inlined as literals, so rows carry only a spec index."""

    specs: Sequence[ReportSpec]
    spread_by = ("doc_id",)

    def wanted(self, sheets: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spec`` for each sheet and each spec of its source."""
        indices: dict[str, list[int]] = {}
        for index, spec in enumerate(self.specs):
            indices.setdefault(spec.source_name, []).append(index)
        matches = try_element_at(
            _literal(indices).cast("map<string, array<int>>"), "source_name"
        )
        return sheets.select("doc_id", explode(matches).alias("spec"))

    def specs_per_sheet(self, sheets: DataFrame) -> float:
        """Return the maximum number of specs applied to a sheet."""
        return max(Counter(spec.source_name for spec in self.specs).values(), default=0)

    def value(self, name: str) -> Column:
        """Return the named setting from the current row's spec."""
        data_type = {"unit_factor": "double", "aliases": "map<string, string>"}.get(
            name, "string"
        )
        values = array(*(_literal(getattr(spec, name)) for spec in self.specs))
        return get(values.cast(f"array<{data_type}>"), "spec")


@dataclass(frozen=True)
class SettingsTable:
    """A spec table of any size, joined to the sheets on ``source_name``.

    Its columns match ``ReportSpec``. ``aliases`` is an array of ``(label, replacement)`` entries;
    the first entry per label is used and entries with a null are ignored. Rows are deduplicated.
    """

    table: DataFrame
    # The join replicates a sheet per spec, so partition by spec as well to avoid skew.
    spread_by = ("doc_id", "spec")

    def wanted(self, sheets: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``spec`` and ``settings`` for each sheet and each matching spec."""
        aliases = _entries_to_map(col("aliases")).alias("aliases")
        specs = self.table.distinct().select(
            "source_name",
            struct("spec_name", "source_name", xxhash64("*").alias("content")).alias(
                "spec"
            ),
            struct("title_marker", "stop_prefix", "unit_factor", aliases).alias(
                "settings"
            ),
        )
        return sheets.join(specs, "source_name").select("doc_id", "spec", "settings")

    def specs_per_sheet(self, sheets: DataFrame) -> float:
        """Return the average number of specs applied to a sheet."""
        spec_counts = self.table.groupBy("source_name").agg(count("*").alias("specs"))
        counts_by_sheet = sheets.select("source_name").join(
            spec_counts, "source_name", "left"
        )
        table_count, sheet_count = column_sums(counts_by_sheet, col("specs"), lit(1))
        return table_count / max(sheet_count, 1)

    def value(self, name: str) -> Column:
        """Return the named setting from the current row's spec."""
        return col("spec" if name in ("spec_name", "source_name") else "settings")[name]


Settings = LiteralSettings | SettingsTable


def _entries_to_map(entries: Column) -> Column:
    non_null = F.filter(
        entries, lambda e: e["label"].isNotNull() & e["replacement"].isNotNull()
    )
    deduped = F.filter(
        non_null, lambda e, i: array_position(non_null["label"], e["label"]) == i + 1
    )
    return map_from_entries(deduped)


def _literal(value: object) -> Column:
    if isinstance(value, Mapping):
        return create_map(*(lit(part) for entry in value.items() for part in entry))
    return lit(value)
