"""Tests for JDBC loads against an in-process database. All credentials are fake."""

from dataclasses import replace
from datetime import datetime

import pytest
from reportflow.schemas import OIL_PRODUCTION
from reportflow.sources.database import Database, DatabaseTable
from tests.compare import make_df, collect_tuples

NOW = datetime(2026, 1, 1)


def test_database_url_takes_precedence():
    url = "postgresql+psycopg2://etl:p%40ss@db.example:6543/stats?sslmode=require"
    db_config = Database.from_environment(
        {"DATABASE_URL": url, "POSTGRES_PASSWORD": "other"}
    )
    assert db_config.url == "jdbc:postgresql://db.example:6543/stats?sslmode=require"
    assert (db_config.user, db_config.password) == ("etl", "p@ss")
    assert "p@ss" not in repr(db_config)


def test_empty_url_falls_back_to_postgres_variables_and_defaults():
    env = {"DATABASE_URL": "", "POSTGRES_PASSWORD": "p@ss", "POSTGRES_DB": "stats"}
    expected = Database("jdbc:postgresql://localhost:5432/stats", "postgres", "p@ss")
    assert Database.from_environment(env) == expected


def test_missing_url_and_password_raises():
    with pytest.raises(RuntimeError, match="DATABASE_URL or POSTGRES_PASSWORD"):
        Database.from_environment({"POSTGRES_USER": "etl", "POSTGRES_PASSWORD": ""})


def test_load_retries_after_duplicate_task_commit(spark, database, monkeypatch):
    table = DatabaseTable(spark, database, OIL_PRODUCTION).create()
    original_write = table._write

    def duplicate_first_write(df, table_name, mode):
        monkeypatch.undo()
        original_write(df, table_name, mode)
        original_write(df, table_name, "append")

    monkeypatch.setattr(table, "_write", duplicate_first_write)
    table.replace(make_df(spark, "oil_production", [(1, "LIGHT")]))
    assert collect_tuples(table.read(), "id") == [(1,)]
