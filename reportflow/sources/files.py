"""List, read and write whole files on the executors using PyArrow filesystems.

Spark's built-in file source lists a directory in a single process, treats paths as globs, and
silently skips empty files and names starting with ``_`` or a dot, which could drop input files.
This module is pickled by value, so its executor code must not use other reportflow modules.
"""

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportflow.session import materialize, temporary_setting
from reportflow.sources.folders import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marker, OS metadata and checksum files to exclude from directory listings.
BOOKKEEPING = re.compile(r"_SUCCESS|\.DS_Store|\..*\.crc")

_LISTING = (
    "source_name string, root string, path string, file_name string, delivered_at timestamp_ntz, "
    "size_bytes bigint, is_folder boolean"
)
# Size tasks by bytes and file count: decoding is slow, and each file has a fixed open cost.
_BYTES_PER_TASK = 16 * 2**20
_FILES_PER_TASK = 2_000
# Keep batches small: a Python worker holds several copies of each and does not release the memory.
_BYTES_PER_BATCH, _NAMES_PER_BATCH = 2**20, 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def list_files(
    spark: SparkSession, roots: Mapping[str, Folder]
) -> tuple[DataFrame, int]:
    """Return a recursive file listing of each source's root and the task count for reading it.

    A root may be a single file. ``file_name`` is relative to the root. Each directory level runs
    as one Spark job, with the directories distributed across its tasks.
    """
    schema = StructType.fromDDL(_LISTING)
    cores = spark.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(schema)
    root_rows = [
        {"source_name": name, "root": _to_arrow_uri(root)}
        for name, root in roots.items()
    ]
    folders = spark.createDataFrame(
        pa.Table.from_pylist(root_rows, arrow_schema), schema
    )
    levels = [folders.limit(0)]
    num_tasks = 0
    folder_count = len(root_rows)
    while folder_count:
        stats = Observation()
        level = folders.mapInArrow(partial(_list_folders, schema=arrow_schema), schema)
        cost = F.sum(
            coalesce("size_bytes", lit(0)) / _BYTES_PER_TASK + 1 / _FILES_PER_TASK
        )
        level = level.observe(
            stats, count_if("is_folder").alias("folders"), cost.alias("tasks")
        )
        levels.append(materialize(level))
        folder_count = stats.get["folders"]
        num_tasks = num_tasks + (stats.get["tasks"] or 0)
        folders = (
            levels[-1].where("is_folder").repartition(max(min(folder_count, cores), 1))
        )
    listing = reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
    return listing, max(int(num_tasks), cores)


def with_content(listing: DataFrame, num_tasks: int) -> DataFrame:
    """Add a ``content`` column with each file's bytes. An unreadable file fails the job."""
    ddl = f"{listing.schema.toDDL()}, content binary"
    return (
        listing.repartition(num_tasks, "path")
        .mapInArrow(_read_files, ddl)
        .drop("root", "path")
    )


def with_file_reader(transform: Callable) -> Callable:
    """Wrap a batch transform that needs file ``content`` so that it accepts listing batches.

    Reading and transforming then share one Python worker, whereas a transform after
    ``with_content`` needs a second worker per task. Rows with a null ``path`` get null content.
    """
    return lambda batches: transform(_read_files(batches))


def write_files(files: DataFrame, root: Folder) -> None:
    """Write each row's ``content`` to its ``path`` under ``root``.

    Each file is published atomically, so readers never see partial files and task retries are safe.
    """
    write_batches = partial(_write_files, root=_to_arrow_uri(root))
    written_paths = files.select("path", "content").mapInArrow(
        write_batches, "path string"
    )
    with temporary_setting(files.sparkSession, _BATCH_SETTING, str(_BYTES_PER_BATCH)):
        written_paths.write.format("noop").mode("append").save()


def _to_arrow_uri(folder: Folder) -> str:
    """Return the folder's URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to Arrow's ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", folder.uri())


def _list_folders(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.to_pylist():
            fs, base_path = FileSystem.from_uri(folder["root"])
            path_info = fs.get_file_info(folder["path"] or base_path)
            entries = (
                [path_info]
                if path_info.is_file
                else _folder_entries(fs, path_info.path)
            )
            rows = (
                {
                    **folder,
                    "path": entry.path,
                    "file_name": entry.path[len(base_path) + 1 :] or entry.base_name,
                    "delivered_at": entry.mtime_ns and entry.mtime_ns // 1000,
                    "size_bytes": entry.size,
                    "is_folder": entry.type == FileType.Directory,
                }
                for entry in entries
                if path_info.is_file or not BOOKKEEPING.fullmatch(entry.base_name)
            )
            while chunk := list(islice(rows, _NAMES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)


def _folder_entries(fs: FileSystem, path: str) -> Iterator[FileInfo]:
    """Yield a directory's direct children. Arrow lists eagerly, so scan local paths lazily."""
    if not isinstance(fs, LocalFileSystem):
        yield from fs.get_file_info(FileSelector(path))
        return
    with os.scandir(path) as children:
        entries = (fs.get_file_info(child.path) for child in children)
        yield from (entry for entry in entries if entry.type != FileType.NotFound)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots, paths = batch["root"].to_pylist(), batch["path"].to_pylist()
        fs_by_root = {root: FileSystem.from_uri(root)[0] for root in set(roots)}
        contents, buffered_bytes = [], 0
        for end, (root, path) in enumerate(zip(roots, paths), 1):
            if path is None:
                contents.append(None)
            else:
                with fs_by_root[root].open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(paths):
                rows = batch.slice(end - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _write_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for batch in batches:
        paths = batch["path"].to_pylist()
        for folder in {"_drafts", *(path.rpartition("/")[0] for path in paths)}:
            fs.create_dir(f"{base_path}/{folder}")
        for path, content in zip(paths, batch["content"]):
            staging_path = f"{base_path}/_drafts/{uuid.uuid4().hex}"
            with fs.open_output_stream(staging_path, compression=None) as stream:
                stream.write(content.as_py())
            fs.move(staging_path, f"{base_path}/{path}")
        yield batch.select(["path"])
