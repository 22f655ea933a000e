import os
from pathlib import Path

import pytest

from reportflow.cli import main, named_queries
from reportflow.plans.reports import REPORTS
from reportflow.schemas import ETL_RUNS, GAS_PRODUCTION
from reportflow.sources.database import DatabaseTable
from reportflow.sources.warehouse import Warehouse
from reportflow.specs import GAS
from tests.builders import make_report_grid, make_workbook
from tests.compare import make_df, load_table, collect_tuples


@pytest.fixture
def files(tmp_path):
    (tmp_path / "oil.xlsx").write_bytes(
        make_workbook(make_report_grid(["Light", 1.5, 2]))
    )
    (tmp_path / "gas.xlsx").write_bytes(
        make_workbook(make_report_grid(["Gasa", 3], spec=GAS))
    )
    return ["--oil", str(tmp_path / "oil.xlsx"), "--gas", str(tmp_path / "gas.xlsx")]


@pytest.fixture
def stored(spark, tmp_path):
    return ["--warehouse", os.path.relpath(tmp_path / "the team's tables")]


def test_refresh_report_and_purge_end_to_end(spark, files, stored, tmp_path, capsys):
    stored += ["--catalog-database", "from_cli"]
    main(["refresh", "--strict", *files, *stored])
    main(["report", *stored])
    stdout = capsys.readouterr().out
    assert "1500.00" in stdout and "3000000.00" in stdout
    runs_query = "SELECT source_name, status FROM from_cli.etl_runs ORDER BY run_id"
    assert collect_tuples(spark.sql(runs_query)) == [
        ("crude_oil", "success"),
        ("natural_gas", "success"),
    ]
    main(["report", "--only", *REPORTS, "--output", str(tmp_path / "reports"), *stored])
    freshness_df = spark.read.parquet(str(tmp_path / "reports" / "freshness"))
    assert collect_tuples(freshness_df, "is_overdue") == [(False,)] * 2
    main(["purge", "--before", "2999-01-01", *stored])
    assert collect_tuples(spark.sql(runs_query)) == []


def test_scheduled_refresh_loads_database(spark, files, stored, database, monkeypatch):
    monkeypatch.setenv("DATABASE_URL", database.url)
    main(["init", *stored])
    main(["publish", *stored])
    main(["scheduled", "--retry-wait", "0", "--to-database", *files, *stored])
    loaded_df = DatabaseTable(spark, database, GAS_PRODUCTION).read()
    assert collect_tuples(loaded_df, "id", "field_name", "volume_m3") == [
        (1, "GAS", 3_000_000)
    ]
    assert (
        collect_tuples(DatabaseTable(spark, database, ETL_RUNS).read(), "status")
        == [("success",)] * 2
    )


def test_close_abandoned_writes_all_closed_runs(spark, stored, tmp_path):
    running_runs = [(n, "feed", None, None, "running") for n in range(300)]
    Warehouse(spark, stored[1]).create().runs.adopt(
        make_df(spark, "etl_runs", running_runs)
    )
    main(["close-abandoned", "--output", str(tmp_path / "closed"), *stored])
    assert (
        spark.read.parquet(str(tmp_path / "closed")).filter("status = 'failed'").count()
        == 300
    )


def test_audit_and_watch_process_unpacked_workbooks(spark, data_root, stored, tmp_path):
    inbox_args = ["--inbox", str(tmp_path / "my inbox")]
    main(["unpack", "--data", str(data_root / "sf0.001"), *inbox_args])
    main(["audit", *inbox_args, *stored])
    main(["watch", *inbox_args, *stored])
    main(["close-abandoned", "--hours", "0", *stored])
    contents = load_table(data_root / "sf0.001", "workbooks")["content"]
    runs_df = Warehouse(spark, stored[1]).runs.table.read()
    assert runs_df.count() == 2 * len(contents) - contents.null_count
    assert runs_df.filter("error_message = 'abandoned'").isEmpty()


def test_refresh_error_propagates_to_caller(stored, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["refresh", "--inbox", str(tmp_path / "absent"), *stored])


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in named_queries() if f"| `{name}` |" not in query_docs] == []


def test_named_query_writes_result(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "latest_runs",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
