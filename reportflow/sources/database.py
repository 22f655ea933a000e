"""Read and write relational database tables over JDBC."""

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import quote, unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reportflow.errors import load_errors
from reportflow.schemas import CORE_TABLES, Field, Table
from reportflow.session import is_local

URL_SETTING = "DATABASE_URL"
PASSWORD_SETTING = "POSTGRES_PASSWORD"
# Optional connection environment variables and their defaults.
DEFAULT_SETTINGS = {
    "POSTGRES_USER": "postgres",
    "POSTGRES_HOST": "localhost",
    "POSTGRES_PORT": "5432",
    "POSTGRES_DB": "reportflow",
}
INSERT_BATCH_ROWS = 1_000
LOAD_ATTEMPTS = 3

_RETURN_GENERATED_KEYS = 1


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for PostgreSQL or Derby.

    ``connections`` limits how many tasks use the database concurrently. ``table_prefix`` is
    prepended to table names to isolate trial runs from the production tables.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    table_prefix: str = ""

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database":
        """Read settings from ``DATABASE_URL`` if non-empty, otherwise from ``POSTGRES_*``."""
        if not cls.is_configured(environment):
            raise RuntimeError(
                f"To reach a database, set {URL_SETTING} or {PASSWORD_SETTING}."
            )
        if environment.get(URL_SETTING):
            return cls.from_url(environment[URL_SETTING])
        user, host, port, name = (
            environment.get(*entry) for entry in DEFAULT_SETTINGS.items()
        )
        url = f"jdbc:postgresql://{host}:{port}/{quote(name)}"
        return cls(url, user, environment[PASSWORD_SETTING])

    @staticmethod
    def is_configured(environment: Mapping[str, str] = os.environ) -> bool:
        return bool(environment.get(URL_SETTING) or environment.get(PASSWORD_SETTING))

    @classmethod
    def from_url(cls, url: str) -> "Database":
        """Build settings from a JDBC URL or ``postgresql://user:password@host:port/name``."""
        if url.startswith("jdbc:"):
            return cls(url)
        parts = urlsplit(url)
        dialect = (
            "postgresql"
            if parts.scheme == "postgres"
            else parts.scheme.partition("+")[0]
        )
        address = parts._replace(
            scheme=dialect, netloc=parts.netloc.rpartition("@")[2]
        ).geturl()
        user, password = (
            text and unquote(text) for text in (parts.username, parts.password)
        )
        return cls(f"jdbc:{address}", user, password)

    @classmethod
    @contextmanager
    def in_process(cls, spark: SparkSession) -> Iterator["Database"]:
        """Yield an in-memory Derby database and drop it on exit. Requires Spark local mode."""
        if not is_local(spark):
            raise RuntimeError(
                f"Executors cannot share an in-process database: set {URL_SETTING}."
            )
        # Derby would otherwise leave a log file in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", null_stream_method
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        try:
            yield cls(f"{url};create=true", connections=4)
        finally:
            # Derby drops a database through a connection request, and throws even on success.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")

    def options(self) -> dict[str, str]:
        jdbc_options = {"url": self.url, "user": self.user, "password": self.password}
        return {
            name: value for name, value in jdbc_options.items() if value is not None
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator["Transaction"]:
        """Yield a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name in self.options().keys() - {"url"}:
            properties.setProperty(name, getattr(self, name))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            finally:
                connection.rollback()

    def column_type(self, column: Field) -> str:
        if column.type != "string":
            return column.type.upper().removesuffix("_NTZ")
        if column.max_length is None:
            return "CLOB" if self._is_derby else "TEXT"
        # Derby counts UTF-16 code units, so a non-BMP character counts as two.
        return f"VARCHAR({column.max_length * (2 if self._is_derby else 1)})"

    def column_default(self, column: Field) -> str | None:
        if column.stamped:
            return (
                "CURRENT_TIMESTAMP" if self._is_derby else "(now() AT TIME ZONE 'UTC')"
            )
        return None if column.default is None else repr(column.default)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


class Transaction:
    """Executes SQL statements on an open JDBC connection. Parameters are bound as strings."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._prepared(sql, parameters).executeUpdate()

    def insert(self, sql: str, *parameters: object) -> int:
        """Insert one row and return its generated ID."""
        statement = self._prepared(sql, parameters, _RETURN_GENERATED_KEYS)
        statement.executeUpdate()
        return _fetch_first_long(statement.getGeneratedKeys())

    def integer(self, sql: str) -> int:
        """Return the integer result of a scalar query, or 0 if it is null."""
        return _fetch_first_long(self._prepared(sql, ()).executeQuery())

    def is_generated(self, table: str, column: str) -> bool:
        """Return whether the column is auto-incremented."""
        with closing(self._prepared(f"SELECT {column} FROM {table}", ())) as statement:
            return statement.getMetaData().isAutoIncrement(1)

    def _prepared(self, sql: str, parameters: Sequence[object], *options: int):
        statement = self._connection.prepareStatement(sql, *options)
        for index, value in enumerate(parameters, 1):
            statement.setString(index, None if value is None else str(value))
        return statement


class DatabaseTable:
    """A JDBC table described by ``definition``. Loads can use it in place of a ``StoredTable``.

    Loads are atomic: tasks write to a staging table, then a single transaction copies the rows to
    the target table. Loads never create the target table.
    """

    def __init__(self, spark: SparkSession, database: Database, definition: Table):
        self.spark = spark
        self.database = database
        self.definition = definition
        self.name = database.table_prefix + definition.name
        self._id = f'"{definition.id_column}"'

    def create(self) -> "DatabaseTable":
        """Create the table with its constraints, defaults and indexes if it does not exist."""
        with suppress(Py4JJavaError):
            self._require()
            return self
        with self.database.transaction(self.spark) as transaction:
            columns = ", ".join(map(self._column_ddl, self.definition.fields))
            transaction.execute(f"CREATE TABLE {self.name} ({columns})")
            for name in (
                column.name for column in self.definition.fields if column.indexed
            ):
                transaction.execute(
                    f'CREATE INDEX {self.name}_by_{name} ON {self.name} ("{name}")'
                )
        return self

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ID range."""
        partitioning = {
            "partitionColumn": self.definition.id_column,
            "lowerBound": self._integer(f"SELECT min({self._id}) FROM {self.name}"),
            "upperBound": self._integer(f"SELECT max({self._id}) FROM {self.name}"),
            "numPartitions": self.database.connections,
        }
        reader = self.spark.read.format("jdbc").options(
            fetchsize=10_000, preferTimestampNTZ=True
        )
        return reader.options(
            dbtable=self.name, **partitioning, **self.database.options()
        ).load()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows``, preserving its definition."""
        parent_tables = {
            column.references for table in CORE_TABLES for column in table.fields
        }
        clear_command = (
            "DELETE FROM" if self.definition.name in parent_tables else "TRUNCATE TABLE"
        )
        with self._loading(rows, self.definition.columns) as (transaction, insert_sql):
            transaction.execute(f"{clear_command} {self.name}")
            transaction.execute(insert_sql)
            self._generate_ids_above_stored(transaction)

    def add_missing(self, rows: DataFrame) -> None:
        """Insert only the rows whose IDs are not already in the table."""
        match_sql = (
            f"SELECT 1 FROM {self.name} held WHERE held.{self._id} = staged.{self._id}"
        )
        with self._loading(rows, self.definition.columns) as (transaction, insert_sql):
            if transaction.execute(f"{insert_sql} WHERE NOT EXISTS ({match_sql})"):
                self._generate_ids_above_stored(transaction)

    def append_in_order(self, rows: DataFrame, order_by: str) -> None:
        """Append rows sorted by the ``order_by`` column, letting the database generate IDs."""
        columns = [
            name
            for name in self.definition.columns
            if name != self.definition.id_column
        ]
        with self._loading(rows, columns, order_by) as (transaction, insert_sql):
            transaction.execute(f'{insert_sql} ORDER BY "{order_by}"')

    def insert_row(self, **values: object) -> int:
        """Insert and commit one row, with defaults for omitted columns, and return its ID."""
        placeholders = ", ".join(map(self._parameter, values))
        sql = f"INSERT INTO {self.name} ({_quote_identifiers(values)}) VALUES ({placeholders})"
        with load_errors(self.name), self.database.transaction(
            self.spark
        ) as transaction:
            return transaction.insert(sql, *values.values())

    def update_row(self, row_id: int, **values: object) -> None:
        """Update the row with this ID, if it exists, and commit."""
        assignments = ", ".join(
            f'"{name}" = {self._parameter(name)}' for name in values
        )
        sql = f"UPDATE {self.name} SET {assignments} WHERE {self._id} = {row_id:d}"
        with load_errors(self.name), self.database.transaction(
            self.spark
        ) as transaction:
            transaction.execute(sql, *values.values())

    @contextmanager
    def _loading(
        self, rows: DataFrame, columns: Sequence[str], *extra_columns: str
    ) -> Iterator[tuple[Transaction, str]]:
        """Stage ``rows``, then yield a transaction and the INSERT statement for ``columns``.

        A task that fails just after committing stages duplicates when it is retried. A row count
        check detects this, and the staging table is rewritten.
        """
        staging = f"staged_{uuid.uuid4().hex}"
        rows = rows.select(*columns, *extra_columns)
        with load_errors(self.name):
            self._require()
            expected = rows.count()
            try:
                for _ in range(LOAD_ATTEMPTS):
                    self._write(rows, staging, "overwrite")
                    if self._integer(f"SELECT count(*) FROM {staging}") == expected:
                        break
                else:
                    raise RuntimeError(
                        f"the database did not get just the {expected} rows sent"
                    )
                cols = _quote_identifiers(columns)
                insert_sql = f"INSERT INTO {self.name} ({cols}) SELECT {cols} FROM {staging} staged"
                with self.database.transaction(self.spark) as transaction:
                    yield transaction, insert_sql
            finally:
                with suppress(Py4JJavaError), self.database.transaction(
                    self.spark
                ) as transaction:
                    transaction.execute(f"DROP TABLE {staging}")

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": INSERT_BATCH_ROWS,
            "numPartitions": self.database.connections,
        }
        options |= {"dbtable": table, **self.database.options()}
        rows.write.save(format="jdbc", mode=mode, **options)

    def _generate_ids_above_stored(self, transaction: Transaction) -> None:
        if transaction.is_generated(self.name, self._id):
            max_id = transaction.integer(f"SELECT max({self._id}) FROM {self.name}")
            restart_clause = (
                f"ALTER COLUMN {self._id} RESTART WITH {max(max_id, 0) + 1}"
            )
            transaction.execute(f"ALTER TABLE {self.name} {restart_clause}")

    def _require(self) -> None:
        self._integer(f"SELECT count(*) FROM {self.name} WHERE 1 = 0")

    def _integer(self, query: str) -> int:
        with self.database.transaction(self.spark) as transaction:
            return transaction.integer(query)

    def _parameter(self, name: str) -> str:
        """Return a column's SQL placeholder. Strings are not cast, to avoid silent truncation."""
        column = self.definition.fields[self.definition.columns.index(name)]
        if column.type == "string":
            return "?"
        return f"CAST(CAST(? AS VARCHAR(40)) AS {self.database.column_type(column)})"

    def _column_ddl(self, column: Field) -> str:
        parts = [f'"{column.name}"', self.database.column_type(column)]
        if default := self.database.column_default(column):
            parts.append(f"DEFAULT {default}")
        if column.required:
            parts.append("NOT NULL")
        if column.name == self.definition.id_column:
            parts.append("GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY")
        if column.references:
            parent_table = self.database.table_prefix + column.references
            parts.append(f"REFERENCES {parent_table} ON DELETE CASCADE")
        return " ".join(parts)


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _fetch_first_long(result_set) -> int:
    with closing(result_set):
        result_set.next()
        return result_set.getLong(1)
