"""Table schemas: column types, constraints and defaults."""

from dataclasses import dataclass, replace

from reportflow.specs import GAS, OIL

VOLUME_TYPE = "decimal(15,2)"
VOLUME_TOTAL_TYPE = "decimal(25,2)"
RATE_TYPE = "decimal(8,4)"
MAX_NAME_LENGTH = 200

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
EXTRACT, TRANSFORM, LOAD = STAGES = ("extract", "transform", "load")
RUN_COUNTERS = ("rows_extracted", "rows_loaded", "rows_rejected")

# Natural key and required columns of a production record.
RECORD_KEY = ("field_name", "operator", "production_date")
RECORD_COLUMNS = (*RECORD_KEY, "volume_m3")


@dataclass(frozen=True)
class Field:
    """A column definition. ``stamped`` columns default to the write timestamp.

    In a database, ``indexed`` adds an index and ``references`` names a foreign key's target table.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | int | None = None
    stamped: bool = False
    indexed: bool = False
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``id_column``, if set, names its surrogate key.

    ``lineage`` columns identify a row's source. Parquet tables store them when present in the
    loaded data, and return them only on request.
    """

    name: str
    fields: tuple[Field, ...]
    id_column: str | None = None
    partition_by: tuple[str, ...] = ()
    lineage: tuple[Field, ...] = ()

    @classmethod
    def plain(cls, name: str, /, **column_types: str) -> "Table":
        """Define a table from column names and types, without constraints or defaults."""
        return cls(name, tuple(Field(*column) for column in column_types.items()))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def with_fields(self, *extra_fields: Field) -> "Table":
        return replace(self, fields=(*self.fields, *extra_fields))


_DOC_ID_FIELD = Field("doc_id", "bigint")

_PRODUCTION_FIELDS = (
    Field("id", "bigint", required=True),
    Field("field_name", "string", max_length=MAX_NAME_LENGTH, indexed=True),
    Field("operator", "string", max_length=MAX_NAME_LENGTH),
    Field("production_date", "date", indexed=True),
    Field("volume_m3", VOLUME_TYPE),
    Field("province", "string", max_length=10, default="AB"),
    Field("loaded_at", "timestamp_ntz", stamped=True),
)
PRODUCTION = Table("production", _PRODUCTION_FIELDS, "id", lineage=(_DOC_ID_FIELD,))
OIL_PRODUCTION = replace(PRODUCTION, name="oil_production")
GAS_PRODUCTION = replace(PRODUCTION, name="gas_production")
PRODUCTION_TABLES = {OIL.source_name: OIL_PRODUCTION, GAS.source_name: GAS_PRODUCTION}

ETL_RUNS = Table(
    "etl_runs",
    (
        Field("run_id", "bigint", required=True),
        Field("source_name", "string", required=True, max_length=100, indexed=True),
        Field("started_at", "timestamp_ntz", stamped=True),
        Field("finished_at", "timestamp_ntz"),
        Field(
            "status",
            "string",
            required=True,
            max_length=20,
            default=RUNNING,
            indexed=True,
        ),
        *(Field(counter, "bigint", default=0) for counter in RUN_COUNTERS),
        Field("error_rate", RATE_TYPE, default=0),
        Field("error_message", "string"),
    ),
    id_column="run_id",
)

QUALITY_ISSUES = Table(
    "quality_issues",
    (
        Field("issue_id", "bigint", required=True),
        Field("run_id", "bigint", indexed=True, references=ETL_RUNS.name),
        Field("source_name", "string", required=True, max_length=100),
        Field("row_identifier", "string", max_length=100),
        Field("issue_type", "string", required=True, max_length=100),
        Field("issue_detail", "string"),
        Field("created_at", "timestamp_ntz", stamped=True),
    ),
    id_column="issue_id",
    lineage=(_DOC_ID_FIELD,),
)

CORE_TABLES = (OIL_PRODUCTION, GAS_PRODUCTION, ETL_RUNS, QUALITY_ISSUES)

# Start and finish events that have not been merged into the run log yet.
RUN_EVENTS = Table.plain(
    "run_events",
    event_id="bigint",
    run_id="bigint",
    event_type="string",
    event_at="timestamp_ntz",
    source_name="string",
    status="string",
    **dict.fromkeys(RUN_COUNTERS, "bigint"),
    error_rate=RATE_TYPE,
    error_message="string",
)

# Processing outcome of each workbook per run, including workbooks that were not loaded.
WORKBOOK_LOG = Table.plain(
    "workbook_log",
    run_id="bigint",
    doc_id="bigint",
    source_name="string",
    publisher="string",
    file_name="string",
    delivered_at="timestamp_ntz",
    status="string",
    failed_stage="string",
    reason="string",
    **dict.fromkeys(RUN_COUNTERS, "bigint"),
)

# Maps each record batch to the run that processed it.
BATCH_RUNS = Table.plain("batch_runs", run_id="bigint", batch_id="bigint")
