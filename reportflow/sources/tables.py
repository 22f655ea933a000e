"""Versioned Parquet tables with atomic overwrites.

Spark's overwrite mode deletes the old data before committing the new data, and cannot read from
the table it is writing. Instead, each overwrite goes to a new directory (``v1``, ``v2``, ...) that
gets a marker file on commit. Readers use the latest committed version. Concurrent appends are
safe, but an overwrite requires exclusive write access.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reportflow.errors import LoadError, load_errors
from reportflow.schemas import Field, Table
from reportflow.session import NO_SUCCESS_FILE
from reportflow.sources.folders import Folder

_COMPLETE_MARKER = "_COMPLETE"
_COUNTER_DIR = "_last_id"
_MAX_COUNTER_LISTINGS = 1_000


class StoredTable:
    """A versioned Parquet table described by ``definition`` and stored under ``root``.

    If ``database`` is set, a catalog table in that database tracks the current version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        definition: Table,
        database: str | None = None,
    ):
        self.spark = spark
        self.definition = definition
        self.name = definition.name
        self.folder = Folder(spark, f"{root}/{definition.name}")
        self._catalog_name = database and f"`{database}`.`{definition.name}`"

    def exists(self) -> bool:
        return self._newest_complete() is not None

    def create(self) -> "StoredTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            (self.folder / "v1").mark(_COMPLETE_MARKER)
        self._update_catalog()
        return self

    def read(self, with_lineage: bool = False) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        current = self._newest_complete()
        if current is None:
            raise FileNotFoundError(
                f"Table {self.name} does not exist at {self.folder.path}"
            )
        definition = self.definition.with_fields(
            *self.definition.lineage if with_lineage else ()
        )
        return self.spark.read.schema(definition.schema).parquet(current.path)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table. A failed or interrupted write keeps the old data."""
        self._load_target()
        version = self._next_version()
        self._write(rows, version)
        version.mark(_COMPLETE_MARKER)
        self._update_catalog()

    def append(self, rows: DataFrame) -> None:
        """Append rows via a staging directory, since concurrent Spark appends conflict."""
        if self.definition.partition_by:
            raise LoadError(self.name, "a partitioned table can only be replaced")
        version = self._load_target().path.rpartition("/")[2]
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_dir = self.folder / staging_name
        try:
            self._write(rows, staging_dir)
            for name in staging_dir.names():
                self.folder.move(f"{staging_name}/{name}", f"{version}/{name}")
        finally:
            staging_dir.discard()
        self._update_catalog()

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._next_version().mark(_COMPLETE_MARKER)
        self._update_catalog()

    def size_bytes(self) -> int:
        """Return the current version's size, or 0 if the table is missing or has no data files."""
        current = self._newest_complete()
        return current.size_bytes() if current else 0

    def highest_id(self) -> int | None:
        return self.read().agg(F.max(self.definition.id_column)).first()[0]

    def superseded(self) -> list[str]:
        """Return the paths of older versions, for retention cleanup."""
        current = self._newest_complete()
        paths = [f"{self.folder.path}/v{version}" for version in self._versions()]
        return paths[: paths.index(current.path)] if current else []

    def _write(self, rows: DataFrame, target_dir: Folder) -> None:
        lineage = [
            field for field in self.definition.lineage if field.name in rows.columns
        ]
        fields = (*self.definition.fields, *lineage)
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in fields
        ]
        with load_errors(self.name):
            writer = rows.selectExpr(*cast_exprs).write.options(**NO_SUCCESS_FILE)
            writer.partitionBy(*self.definition.partition_by).parquet(target_dir.path)

    def _load_target(self) -> Folder:
        current = self._newest_complete()
        if current is None:
            raise LoadError(self.name, f"it does not exist at {self.folder.path}")
        return current

    def _versions(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.folder.names() if re.fullmatch(r"v\d+", name)
        )

    def _newest_complete(self) -> Folder | None:
        for version in reversed(self._versions()):
            if self.folder.has(f"v{version}/{_COMPLETE_MARKER}"):
                return self.folder / f"v{version}"
        return None

    def _next_version(self) -> Folder:
        return self.folder / f"v{max(self._versions(), default=0) + 1}"

    def _update_catalog(self) -> None:
        if not self._catalog_name:
            return
        location = sql_string_literal(self._load_target().absolute())
        columns = ", ".join(map(_column_ddl, self.definition.fields))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name} ({columns}) "
            f"USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {self._catalog_name} SET LOCATION {location}")
        self.spark.catalog.refreshTable(self._catalog_name)


class IdCounter:
    """A high-water mark for a table's IDs, persisted as a directory name alongside the data.

    Unlike the table's maximum ID, it survives a purge. IDs are reserved by renaming the directory,
    which acts as a compare-and-swap: one concurrent writer succeeds and the others retry. This
    requires atomic renames, as on HDFS; on filesystems without them, use a single writer.
    """

    def __init__(self, table: StoredTable):
        self._table = table
        self._folder = table.folder / _COUNTER_DIR

    def last(self) -> int:
        """Sync the counter with IDs inserted by SQL or a direct load, and return the highest ID.

        Filtering for IDs above the counter lets Parquet skip data using footer statistics.
        """
        last_id = self._counted()
        id_column = self._table.definition.id_column
        if id_column and self._table.size_bytes():
            higher_ids = (
                self._table.read().select(id_column).filter(col(id_column) > last_id)
            )
            for (last_id,) in higher_ids.orderBy(desc(id_column)).take(1):
                self.advance_to(last_id)
        return last_id

    def advance_to(self, used_id: int | None) -> None:
        while used_id is not None and (last_id := self._counted()) < used_id:
            self._folder.move(str(last_id), str(used_id))

    def reserve(self, count: int) -> int:
        """Permanently reserve the next ``count`` IDs and return the first one."""
        last_id = self.last()
        while count and not self._folder.move(str(last_id), str(last_id + count)):
            last_id = self._counted()
        return last_id + 1

    def _counted(self) -> int:
        if not self._folder.exists():
            # Initialize the counter atomically. If a writer loses the race, its staging directory
            # ends up inside the counter directory and is ignored.
            staging_name = f"_draft-{uuid.uuid4().hex}"
            (self._table.folder / f"{staging_name}/0").make()
            self._table.folder.move(staging_name, _COUNTER_DIR)
        # Retry, because a listing can miss the directory during a concurrent rename.
        for _ in range(_MAX_COUNTER_LISTINGS):
            if counter_values := [
                int(name) for name in self._folder.names() if name.isdigit()
            ]:
                return max(counter_values)
        raise LoadError(
            self._table.name, f"its id counter at {self._folder.path} is empty"
        )


def create_or_replace_table(rows: DataFrame, root: str, name: str) -> StoredTable:
    """Create or replace the table ``name`` with ``rows``, using the DataFrame's schema."""
    table = StoredTable(
        rows.sparkSession, root, Table.plain(name, **dict(rows.dtypes))
    ).create()
    table.replace(rows)
    return table


def sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_ddl(field: Field) -> str:
    column = f"`{field.name}` {field.type}"
    if field.stamped:
        return f"{column} DEFAULT localtimestamp()"
    return column if field.default is None else f"{column} DEFAULT {field.default!r}"
