from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from reportflow.operators.issues import find_orphan_issues
from reportflow.operators.ordering import number_rows
from reportflow.plans.maintenance import close_abandoned, purge_runs
from reportflow.session import get_shared_dir
from reportflow.sources.logs import RunCounters
from reportflow.sources.tables import IdCounter
from reportflow.sources.warehouse import Warehouse
from tests.builders import record
from tests.compare import make_df, collect_tuples

EARLIER, NOW, LATER = (datetime(year, 1, 1) for year in (2025, 2026, 2027))
DAY = date(2024, 1, 1)


@pytest.fixture
def oil(spark, warehouse):
    rows = [
        (n, "LIGHT", f"Operator {n}", DAY, Decimal(1000), "SK", EARLIER) for n in (4, 5)
    ]
    table = warehouse.production("crude_oil")
    table.replace(make_df(spark, "oil_production", rows))
    return table


def test_failed_task_attempts_leave_no_partial_output(spark, oil):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = make_df(spark, "oil_production", [(n * 7,) for n in range(50)]).repartition(4)
    numbered_df = number_rows(
        df.mapInArrow(fail_first_attempt, df.schema), ["id"]
    ).as_ids("id")
    oil.replace(numbered_df.mapInArrow(fail_first_attempt, df.schema))
    assert sorted(collect_tuples(oil.read(), "id")) == [(n,) for n in range(1, 51)]


def test_sql_uses_current_table_version_and_column_defaults(spark, warehouse, oil):
    reopened = Warehouse(spark, warehouse.root, catalog_database="reopened").create()
    assert spark.table("reopened.oil_production").count() == 2
    reopened.production("crude_oil").replace(oil.read().limit(0))
    spark.sql("INSERT INTO reopened.oil_production (id) VALUES (1)")
    spark.sql("INSERT INTO reopened.etl_runs (run_id, source_name) VALUES (1, 'feed')")
    [row], [run] = (
        spark.table("reopened.oil_production").collect(),
        reopened.runs.read().collect(),
    )
    assert (row.province, run.status, run.rows_loaded, run.error_rate) == (
        "AB",
        "running",
        0,
        0,
    )
    assert None not in (row.loaded_at, run.started_at)


def test_run_log_keeps_latest_finish_and_ignores_unknown_runs(spark, tmp_path):
    run_log = Warehouse(spark, tmp_path, clock=lambda: NOW).create().runs
    first_id = run_log.start("feed")
    second_id = run_log.start("other feed")
    run_log.finish(first_id, "failed", error_message="timed out")
    run_log.finish(first_id, "success", RunCounters(32, 31, 1))
    run_log.finish(99, "success")
    expected = [
        (first_id, "feed", NOW, NOW, "success", 32, 31, 1, Decimal("0.0312"), None),
        (second_id, "other feed", NOW, None, "running", 0, 0, 0, 0, None),
    ]
    assert sorted(collect_tuples(run_log.read())) == expected
    run_log.compact()
    assert (
        sorted(collect_tuples(run_log.table.read()))
        == sorted(collect_tuples(run_log.read()))
        == expected
    )


def test_compaction_merges_single_event_into_large_log(spark, warehouse):
    run_log = warehouse.runs
    run_log.adopt(make_df(spark, "etl_runs", [(n, f"feed {n}") for n in range(20_000)]))
    run_log.start("feed")
    run_log.compact()
    assert run_log.table.read().count() == 20_001


def test_ids_from_sql_inserts_and_direct_loads_are_not_reused_even_after_purge(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, catalog_database="filled_by_sql").create()
    rejected_df = make_df(
        spark, "run_id long, source_name string, row_id long", [(2, "feed", 0)]
    )
    spark.sql(
        "INSERT INTO filled_by_sql.etl_runs (run_id, status) VALUES (1, 'success')"
    )
    spark.sql("INSERT INTO filled_by_sql.quality_issues (issue_id) VALUES (4)")
    warehouse.runs.finish(warehouse.runs.start("feed"), "failed")
    warehouse.issues.append_rejects(rejected_df, ["row_id"])
    assert dict(collect_tuples(warehouse.runs.read(), "run_id", "status")) == {
        1: "success",
        2: "failed",
    }
    assert sorted(collect_tuples(warehouse.issues.read(), "issue_id")) == [(4,), (5,)]

    warehouse.runs.table.replace(make_df(spark, "etl_runs", [(30, "feed", EARLIER)]))
    warehouse.issues.table.replace(make_df(spark, "quality_issues", [(70, 30)]))
    purge_runs(warehouse, NOW)
    assert (warehouse.runs.start("feed"), warehouse.issues.last_id()) == (31, 70)


def test_concurrent_starts_get_unique_ids_and_are_all_logged(spark, warehouse):
    def start_run(n):
        return Warehouse(spark, warehouse.root).runs.start(f"feed {n}"), f"feed {n}"

    with ThreadPoolExecutor(8) as pool:
        started_runs = sorted(pool.map(start_run, range(16)))
    assert [run_id for run_id, _ in started_runs] == list(range(1, 17))
    assert (
        sorted(collect_tuples(warehouse.runs.read(), "run_id", "source_name"))
        == started_runs
    )


def test_concurrent_id_reservations_do_not_overlap_or_accumulate_files(warehouse):
    counter = IdCounter(warehouse.issues.table)
    assert counter.last() == 0
    initial_path_count = len(list(Path(warehouse.root).rglob("*")))
    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(counter.reserve, [3] * 200)) == list(range(1, 600, 3))
    assert len(list(Path(warehouse.root).rglob("*"))) == initial_path_count


def test_finish_for_unknown_run_does_not_affect_later_run_with_same_id(warehouse):
    warehouse.runs.finish(1, "failed")
    warehouse.runs.start("feed")
    assert collect_tuples(warehouse.runs.read(), "status") == [("running",)]


def test_start_skips_ids_of_imported_and_merged_runs(spark, warehouse):
    warehouse.runs.adopt(
        make_df(spark, "etl_runs", [(7, "feed", NOW, None, "running")])
    )
    assert warehouse.runs.start("feed") == 8
    events_df = make_df(spark, "run_events", [(1, 20, "start", NOW, "feed")])
    for _ in range(2):
        warehouse.runs.merge(events_df)
    assert warehouse.runs.start("feed") == 21
    assert sorted(collect_tuples(warehouse.runs.read(), "run_id")) == [
        (7,),
        (8,),
        (20,),
        (21,),
    ]


def test_interrupted_purge_leaves_no_orphans_and_ids_are_not_reused(
    spark, warehouse, monkeypatch
):
    runs = [(1, "feed", LATER, None, "success"), (2, "feed", EARLIER, None, "success")]
    warehouse.runs.adopt(make_df(spark, "etl_runs", runs))
    warehouse.issues.adopt(
        make_df(spark, "quality_issues", [(5, 1), (6, None), (7, 2)])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.runs.table, "replace", lambda _: 1 / 0)
        purge_runs(warehouse, NOW)
    assert find_orphan_issues(warehouse.issues.read(), warehouse.runs.read()).isEmpty()

    reopened = Warehouse(spark, warehouse.root)
    purge_runs(reopened, NOW)
    assert collect_tuples(reopened.runs.read(), "run_id") == [(1,)]
    assert sorted(collect_tuples(reopened.issues.read(), "issue_id")) == [(5,), (6,)]
    assert (reopened.runs.start("feed"), reopened.issues.last_id()) == (3, 7)


def test_abandoned_runs_are_closed_once(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, clock=lambda: EARLIER).create()
    warehouse.runs.start("feed")
    assert close_abandoned(warehouse, NOW, NOW - EARLIER).isEmpty()
    [run] = close_abandoned(warehouse, NOW, timedelta(days=364)).collect()
    assert (run.status, run.finished_at, run.error_message) == (
        "failed",
        NOW,
        "abandoned",
    )
    assert close_abandoned(warehouse, NOW).isEmpty()


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
