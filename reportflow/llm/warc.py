"""Represent WARC 1.1 records (ISO 28500) as rows, and read and write standard WARC files.

Each record has a ``head`` (the exact bytes preceding the payload) and a ``payload``. The head holds
the WARC header and, for HTTP messages, the HTTP header. A revisit record is serialized as its head
only; its ``payload`` is that of the referenced record, or null if that is unavailable.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from reportflow.llm.columns import null_to_empty
from reportflow.operators.joins import broadcast_if_small
from reportflow.session import materialize_as_table

# Below this size, a payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_BATCH_BYTES = 8 * 2**20


def header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, or null if missing or empty."""
    header = substring_index(head.cast("string"), _LINE_END * 2, 1)
    return nullif(regexp_extract(header, rf"\n(?i:{name}):[ \t]*([^\r]*)", 1), lit(""))


def record_bytes(head: Column, payload: Column) -> Column:
    """Serialize a record as it appears in a WARC file, including the terminator."""
    return concat(_record_without_terminator(head, payload), lit(_RECORD_END))


def pages_to_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one record (``head``, ``payload``) per page, with its UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes the response record and the rest become revisit records. Ids are stored in the
    Page-ID and Refers-To-Page-ID fields.

    Null HTML and URLs are treated as empty, and line breaks in URLs are percent-encoded. Null ids
    sort last. Rows tied for the lowest id all become responses. Other columns are ignored.
    """
    page_id = col("id")
    canonical_id = col("first")
    digest = col("digest")
    url = regexp_replace(
        regexp_replace(null_to_empty(url_col), "\r", "%0D"), "\n", "%0A"
    )
    payloads_df = pages.select(
        col(id_col).cast("long").alias("id"),
        url.alias("url"),
        null_to_empty(html_col).cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "bytes": octet_length("payload")})
    canonical_ids_df = materialize_as_table(
        payloads_df.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("pages"))
        .filter("pages > 1 AND first IS NOT NULL")
    )
    is_revisit = canonical_id.isNotNull() & ~page_id.eqNullSafe(canonical_id)
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("bytes"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(canonical_id, digest)),
        "Page-ID": page_id,
        "Refers-To-Page-ID": when(is_revisit, canonical_id),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    head = concat(_build_header("WARC/1.1", fields), http_header).cast("binary")
    payloads_df = payloads_df.join(
        broadcast_if_small(canonical_ids_df), "digest", "left"
    )
    return payloads_df.select(head.alias("head"), "payload")


def records_to_pages(records: DataFrame) -> DataFrame:
    """Parse ``pages_to_records`` output into page_id, url, record_type, refers_to and payload."""
    head = col("head")
    return records.select(
        header_field(head, "Page-ID").try_cast("long").alias("page_id"),
        header_field(head, "WARC-Target-URI").alias("url"),
        header_field(head, "WARC-Type").alias("record_type"),
        header_field(head, "Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        "payload",
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write records to a new directory as WARC files, gzipped per file."""
    content = _record_without_terminator(col("head"), col("payload")).cast("string")
    writer = records.select(content).write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="gzip", lineSep=_RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files (plain, or gzipped per file or per record) into ``head`` and ``payload``.

    Each file is read by one task and decompressed record by record. A corrupt file fails the job.
    """

    def parse_files(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
                yield from _batch_records(
                    _parse_records(
                        gzip.open(stream) if is_gzipped else stream, file_path
                    )
                )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_files, "head binary, payload binary")


def _record_without_terminator(head: Column, payload: Column) -> Column:
    is_revisit = header_field(head, "WARC-Type") == "revisit"
    return when(is_revisit | payload.isNull(), head).otherwise(concat(head, payload))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID so a revisit record can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id, digest))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_records(
    stream: BinaryIO, file_path: str
) -> Iterator[tuple[bytes, bytes | None]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{file_path} holds something other than a WARC record.")
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        fields = dict(re.findall(rb"\n([^:\s]+):[ \t]*([^\r]*)", header.lower()))
        block = stream.read(int(fields.get(b"content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"{file_path} has a record that is cut off or states a wrong length."
            )
        if fields.get(b"warc-type") == b"revisit":
            yield header + block, None
        elif fields.get(b"content-type", b"").startswith(b"application/http"):
            http_header, blank_line, payload = block.partition(_RECORD_END)
            yield header + http_header + blank_line, payload
        else:
            yield header, block


def _batch_records(
    records: Iterator[tuple[bytes, bytes | None]],
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows):
        columns = [pa.array(column, pa.binary()) for column in zip(*rows)]
        return pa.record_batch(columns, names=["head", "payload"])

    rows, buffered_bytes = [], 0
    for head, payload in records:
        rows.append((head, payload))
        buffered_bytes += len(head) + len(payload or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield to_record_batch(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows)
