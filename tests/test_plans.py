"""Tests for the query plan properties that determine whether a job scales on a large cluster."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reportflow.operators.joins import join_lookup
from reportflow.operators.reshape import locate_tables
from reportflow.operators.validation import check_records
from reportflow.plans.lookups import AuditLookup, ProductionLookup
from reportflow.queries import audit, production, records, sheets
from reportflow.schemas import OIL_PRODUCTION, RECORD_COLUMNS
from reportflow.session import materialize
from reportflow.sources.datasets import read_table
from reportflow.specs import OIL
from reportflow.streaming import records as streams
from tests.builders import record, make_report_grid, sheet_rows
from tests.compare import make_df


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query, table, key",
    [
        (sheets.oil_report, "sheet_rows", "doc_id"),
        (sheets.dropped_cells, "sheet_rows", "doc_id"),
        (sheets.subtotal_reconciliation, "sheet_rows", "doc_id"),
        (records.valid_records, "raw_records", "batch_id"),
        (records.validation_summary, "raw_records", "batch_id"),
    ],
)
def test_large_table_is_scanned_once_and_shuffled_by_one_key(
    spark, data_dir, query, table, key
):
    plan_text = plan(query(spark, data_dir))
    assert plan_text.count(f"{table}.parquet") == 1
    assert set(re.findall(r"Exchange \w+\((\w+)#\w+, \d+\)", plan_text)) == {key}
    assert plan_text.count("Exchange ") == plan_text.count("FileScan")
    assert "Python" not in plan_text


def test_yearly_totals_use_column_pruning_and_partial_aggregation(spark, data_dir):
    plan_text = plan(production.oil_production_by_year(spark, data_dir))
    assert (
        "ReadSchema: struct<production_date:date,volume_m3:decimal(15,2)>" in plan_text
    )
    assert "partial_sum" in plan_text


def test_latest_runs_avoids_global_sort(spark, data_dir):
    plan_text = plan(audit.latest_runs(spark, data_dir))
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "query", [production.top_operators_by_year, audit.issue_review_sample]
)
def test_rank_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query(spark, data_dir)))


def test_check_records_avoids_skew_on_hot_key(spark):
    raw_rows = [
        record(n, **({"operator": "Hot"} if n % 2 else {})) for n in range(4000)
    ]
    raw_df = make_df(spark, "raw_records", raw_rows).repartition(8)
    batches_df = make_df(
        spark, "record_batches", [(1, "feed", RECORD_COLUMNS), (2, "feed", [])]
    )
    checked_df = check_records(raw_df, ["batch_id"], batches_df, task_rows=100)
    assert checked_df.filter("validation_errors = 'duplicate_record'").count() == 2000
    assert max_partition_share(checked_df) < 0.1


def test_locate_tables_avoids_skew_on_single_large_sheet(spark):
    grid = make_report_grid(*([f"Pool {n}", n, n] for n in range(2000)))
    rows_df = make_df(spark, "sheet_rows", sheet_rows(1, grid)).repartition(8)
    tables = locate_tables(
        make_df(spark, "sheets", [(1, "crude_oil")]), rows_df, task_rows=100
    )
    assert tables.records().filter("row_id DIV 2 * 1000 = volume_m3").count() == 4000
    assert (
        max_partition_share(tables.labels()) < 0.2
        and max_partition_share(tables.records()) < 0.2
    )


@pytest.mark.parametrize("sheet_count, spec_count", [(2000, None), (500, 4)])
def test_large_cell_count_overrides_shuffle_partitions(
    spark, settings, sheet_count, spec_count
):
    settings({"spark.sql.shuffle.partitions": "1"})
    ids_df = spark.range(sheet_count).toDF("doc_id")
    wide_df = make_df(
        spark,
        "sheet_rows",
        sheet_rows(0, make_report_grid(["Light", 1, 2, *[None] * 1000])),
    )
    spec_rows = [
        (f"{n}", "crude_oil", "Table S4.1", None, 1000, None)
        for n in range(spec_count or 0)
    ]
    specs = make_df(spark, "report_specs", spec_rows) if spec_rows else [OIL]
    sheets_df = ids_df.withColumn("source_name", lit("crude_oil"))
    figures_df = locate_tables(
        sheets_df, ids_df.crossJoin(wide_df.drop("doc_id")), specs
    ).figures()
    light_df = figures_df.filter("field_name = 'LIGHT' AND volume_m3 IN (1000, 2000)")
    assert light_df.count() == 4000
    assert max_partition_share(figures_df) < 0.3


def test_locate_tables_avoids_skew_when_sheet_matches_many_specs(spark):
    spec_rows = [(f"{n}", "crude_oil", "Table S4.1", None, 1, None) for n in range(400)]
    rows_df = make_df(
        spark, "sheet_rows", sheet_rows(1, make_report_grid(["Light", 1]))
    )
    sheets_df = make_df(spark, "sheets", [(1, "crude_oil")])
    specs_df = make_df(spark, "report_specs", spec_rows)
    assert (
        max_partition_share(locate_tables(sheets_df, rows_df, specs_df).records()) < 0.2
    )


def test_spec_table_needs_one_scan_and_one_extra_shuffle(spark, data_dir):
    plan_text = plan(sheets.reports_by_spec(spark, data_dir))
    assert plan_text.count("sheet_rows.parquet") == 1
    assert len(re.findall(r"Exchange \w+\(doc_id#\w+, spec", plan_text)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_join_lookup_supports_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 9 = 0, id, NULL) AS key"
    )
    assert "skew=true" in plan(
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_streaming_duplicate_detection_shuffles_once(spark, data_dir, monkeypatch):
    def materialize_spy(df):
        plan_text = df._jdf.queryExecution().executedPlan().toString()
        shuffles.extend(re.findall(r"Exchange hashpartitioning\((.*)\)", plan_text))
        return materialize(df)

    shuffles = []
    row_count = read_table(spark, data_dir, "raw_records").count()
    monkeypatch.setattr(
        "reportflow.operators.groups.PARTITION_ROWS", row_count // 3 + 1
    )
    monkeypatch.setattr(streams, "materialize", materialize_spy)
    assert not records.stream_duplicate_keys(spark, data_dir).isEmpty()
    assert len(shuffles) == 1 and re.fullmatch(r"batch_id#\w+, 3", shuffles[0])


def test_key_counts_avoid_skew_on_large_batch_with_hot_key(spark):
    incoming_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS row_id", "1 AS batch_id", "if(id % 2 = 0, id, NULL) AS operator"
    )
    counted_df = streams._add_key_counts(incoming_df, ["batch_id", "operator"])
    assert counted_df.filter("lowest = 1 AND new = 30000").count() == 30_000
    assert max_partition_share(counted_df) < 0.1


def test_production_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, data_dir, tmp_path
):
    lookup = ProductionLookup(spark, tmp_path, OIL_PRODUCTION)
    lookup.write(read_table(spark, data_dir, "oil_production"))
    plan_text = plan(lookup.by_dates(date(2020, 6, 1), date(2021, 6, 1)))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2020[^]]*<= 2021", plan_text)
    assert "EqualTo(field_name,THERMAL)" in plan(lookup.by_category("THERMAL"))


def test_audit_lookup_clusters_issues_by_run_id(spark, data_dir, tmp_path):
    logs = [
        read_table(spark, data_dir, name) for name in ("etl_runs", "quality_issues")
    ]
    lookup = AuditLookup(spark, tmp_path).write(*logs)
    assert re.search(
        r"PartitionFilters: \[[^]]*= failed", plan(lookup.by_status("failed"))
    )
    assert "EqualTo(run_id,7)" in plan(lookup.issues_of(7))
    by_file = lookup.issues.read().groupBy("_metadata.file_path")
    id_ranges = sorted(
        row[1:] for row in by_file.agg(F.min("run_id"), F.max("run_id")).collect()
    )
    assert len(id_ranges) > 1 and all(
        a[1] <= b[0] for a, b in zip(id_ranges, id_ranges[1:])
    )
