"""Tests that Python workers process whole files in small batches. All file contents are synthetic."""

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from reportflow.sources import files
from reportflow.sources.folders import Folder
from tests.compare import collect_tuples

MB = 2**20


def test_files_are_read_in_small_batches(tmp_path):
    contents = {tmp_path / f"{n}.xlsx": bytes([n]) * (MB // 4) for n in range(30)}
    for path, content in contents.items():
        path.write_bytes(content)
    listing = [{"root": tmp_path.as_uri(), "path": str(path)} for path in contents]
    batches = list(files._read_files([pa.RecordBatch.from_pylist(listing)]))
    assert pa.Table.from_batches(batches)["content"].to_pylist() == list(
        contents.values()
    )
    assert max(batch.nbytes for batch in batches) < 2 * MB


@pytest.mark.parametrize("chosen_size", [None, "32m"])
def test_files_are_written_in_small_batches(spark, tmp_path, monkeypatch, chosen_size):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen_size:
        session.conf.set(config_key, chosen_size)
    original_write = files._write_files
    oversized_batch_count = spark.sparkContext.accumulator(0)

    def write_spy(batches, root):
        for batch in batches:
            oversized_batch_count.add(int(batch.nbytes > 2 * MB))
            yield from original_write([batch], root)

    monkeypatch.setattr(files, "_write_files", write_spy)
    columns = (
        "concat('oil/', id) AS path",
        f"binary(repeat('x', {MB // 4})) AS content",
    )
    files.write_files(
        session.range(0, 30, 1, 1).selectExpr(*columns), Folder(session, tmp_path)
    )
    assert [path.stat().st_size for path in (tmp_path / "oil").iterdir()] == [
        MB // 4
    ] * 30
    assert oversized_batch_count.value == 0
    assert session.conf.get(config_key, None) == chosen_size


def test_large_folder_is_fully_listed_in_small_batches(tmp_path):
    names = [f"{n:04}.xlsx" for n in range(2500)]
    for name in [*names, "_SUCCESS"]:
        (tmp_path / name).touch()
    (tmp_path / "dangling.xlsx").symlink_to(tmp_path / "absent")
    root_batch = pa.RecordBatch.from_pylist([{"root": tmp_path.as_uri(), "path": None}])
    batches = list(
        files._list_folders([root_batch], pa.schema({"file_name": pa.string()}))
    )
    assert sorted(pa.Table.from_batches(batches)["file_name"].to_pylist()) == names
    assert max(batch.num_rows for batch in batches) <= 1000


def test_non_local_folder_is_listed_via_filesystem_api(tmp_path):
    (tmp_path / "oil").mkdir()
    (tmp_path / "oil" / "review.xlsx").touch()
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    assert [entry.path for entry in files._folder_entries(filesystem, "oil")] == [
        "oil/review.xlsx"
    ]
