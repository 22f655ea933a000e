"""Isolated inboxes and warehouses in the shared directory, seeded from a data directory."""

import uuid
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from reportflow.schemas import Table
from reportflow.session import is_local, new_folder
from reportflow.sources.database import Database
from reportflow.sources.datasets import read_table
from reportflow.sources.inbox import Inbox
from reportflow.sources.warehouse import Warehouse
from reportflow.specs import ReportSpec


def create_inbox(spark: SparkSession, data_dir: str, *specs: ReportSpec) -> Inbox:
    """Unpack archived workbooks into a new inbox, filtered to the sources in ``specs`` if given."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    if specs:
        workbooks_df = workbooks_df.filter(
            col("source_name").isin([spec.source_name for spec in specs])
        )
    return Inbox(spark, new_folder(spark, "inbox")).unpack(workbooks_df)


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a warehouse with ``seed_tables`` loaded from ``data_dir`` and other tables empty."""
    warehouse = Warehouse(spark, new_folder(spark, "warehouse")).create()
    for table in seed_tables:
        warehouse.table(table).replace(read_table(spark, data_dir, table.name))
    return warehouse


def create_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Provide the database configured in the environment, with a unique table prefix.

    In local mode, fall back to an in-process database if none is configured.
    """
    if is_local(spark) and not Database.is_configured():
        return Database.in_process(spark)
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    return nullcontext(replace(Database.from_environment(), table_prefix=prefix))
