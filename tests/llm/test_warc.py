import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reportflow.llm.content_archive import ContentArchive
from reportflow.llm.datasets import SCHEMAS
from reportflow.llm.warc import (
    header_field,
    pages_to_records,
    read_warc_files,
    records_to_pages,
    write_warc_files,
)
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import collect_multiset, with_clashing_columns

JUST_ENOUGH, TOO_SMALL = "é" * 50, "x" * 99
# Synthetic payload that mimics the end of one WARC record and the start of the next.
FAKE_HEADER_PAYLOAD = (
    "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00😀" * 3
)
PAGES = [
    (5, "http://a.example/", JUST_ENOUGH, "revisit", 3),
    (3, "http://b.example/é", JUST_ENOUGH, "response", None),
    (3, "http://b.example/é", JUST_ENOUGH, "response", None),
    (None, "http://c.example/", JUST_ENOUGH, "revisit", 3),
    (6, None, TOO_SMALL, "response", None),
    (7, "http://d.example/\r\nPage-ID: 1", TOO_SMALL, "response", None),
    (8, "http://e.example/", None, "response", None),
    (9, "http://f.example/", "", "response", None),
    (10, "http://g.example/", "<p>long</p>" * 300_000, "response", None),
    (11, "http://h.example/", FAKE_HEADER_PAYLOAD, "response", None),
    *(
        (n, "http://i.example/", FAKE_HEADER_PAYLOAD, "revisit", 11)
        for n in range(100, 300)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = with_clashing_columns(
        make_df(spark, SCHEMAS["pages"], [page[:3] for page in PAGES])
    )
    return ContentArchive(spark, str(tmp_path_factory.mktemp("archive"))).write(
        pages_to_records(pages)
    )


def test_pages_round_trip_with_deduplicated_payloads(archive):
    expected = [
        (n, (html or "").encode(), record_type, refers_to)
        for n, _, html, record_type, refers_to in PAGES
    ]
    pages = records_to_pages(archive.read())
    assert collect_multiset(
        pages, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(expected)
    assert (
        dict(collect_tuples(pages, "page_id", "url"))[7]
        == "http://d.example/%0D%0APage-ID: 1"
    )
    assert archive.payloads().count() == 5


def test_revisit_references_original_response_record(archive):
    def collect_header_values(*names):
        headers_df = archive.heads()
        return set(
            collect_tuples(
                headers_df, *(header_field(headers_df["head"], name) for name in names)
            )
        )

    references = collect_header_values("WARC-Refers-To", "Refers-To-Page-ID") - {
        (None, None)
    }
    assert len(references) == 2 and references <= collect_header_values(
        "WARC-Record-ID", "Page-ID"
    )


def test_records_round_trip_through_warc_files(spark, archive, tmp_path):
    write_warc_files(archive.read(), str(tmp_path / "files"), records_per_file=50)
    records_df = read_warc_files(spark, str(tmp_path / "files"))
    restored_archive = ContentArchive(spark, str(tmp_path / "again")).write(records_df)
    assert collect_multiset(restored_archive.read()) == collect_multiset(archive.read())


def test_third_party_records_are_restored_byte_for_byte(spark, tmp_path):
    def make_record(record_type, content_type, block):
        headers = f"warc-type:  {record_type}\r\nContent-Type: {content_type}"
        headers += f"\r\ncontent-length: {len(block)}"
        return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"

    image = bytes(range(256))
    records = [
        make_record("warcinfo", "application/warc-fields", b"software: test\r\n"),
        make_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + image,
        ),
        make_record("resource", "image/png", image),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc_files(spark, str(tmp_path / "crawl.warc.gz"))
    archive = ContentArchive(spark, str(tmp_path / "archive")).write(records_df)
    assert sorted(row.record for row in archive.read().collect()) == sorted(records)
    assert archive.payloads().count() == 2

    (tmp_path / "cut.warc").write_bytes(records[2][:-9])
    with pytest.raises(Exception, match="cut off"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize(("payloads", "complaint"), [(1, "damaged"), (0, "missing")])
def test_reading_corrupt_archive_raises(spark, tmp_path, payloads, complaint):
    # Build a deliberately corrupt archive.
    tables = {
        "heads": pa.table(
            {"head": [b"WARC/1.1\r\n\r\n"], "digest": ["ab"], "is_stored": [True]}
        ),
        "payloads": pa.table({"digest": ["ab"], "payload": [b"other bytes"]})[
            :payloads
        ],
    }
    for name, table in tables.items():
        (tmp_path / name).mkdir()
        pq.write_table(table, tmp_path / name / "part")
    with pytest.raises(Exception, match=complaint):
        ContentArchive(spark, str(tmp_path)).read().collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    records_df = pages_to_records(make_df(spark, SCHEMAS["pages"], []))
    assert ContentArchive(spark, str(tmp_path)).write(records_df).read().collect() == []
