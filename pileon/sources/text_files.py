"""Read and write folders of whole text files as DataFrames with one row per file.

Files are listed, read and written on the executors using `pyarrow.fs`. Spark's built-in readers would list every file
in a single process, and skip empty files and names that start with `_` or `.`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pileon.errors import MissingTableError
from pileon.functions.sql import assign
from pileon.session import materialize_counting, create_scratch_folder
from pileon.sources.filesystem import FileSystem

_MAX_NAME_LENGTH = 200
_PATHS_PER_TASK = 256


def _repartition_paths(paths_df: DataFrame, n_paths: int) -> DataFrame:
    n_partitions = max(
        math.ceil(n_paths / _PATHS_PER_TASK),
        min(n_paths, paths_df.sparkSession.sparkContext.defaultParallelism),
        1,
    )
    return paths_df.repartition(n_partitions, "file_path")


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the `file_path` and `n_bytes` of every file under a folder, traversing breadth-first."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            for entries in batched(
                arrow_fs.get_file_info(pyarrow.fs.FileSelector(f"{root}/{folder}")),
                10_000,
            ):
                paths = [
                    folder + entry.base_name + "/" * (entry.type.name == "Directory")
                    for entry in entries
                ]
                sizes = pa.array([entry.size for entry in entries], pa.int64())
                yield pa.record_batch({"file_path": paths, "n_bytes": sizes})

    is_folder = "endswith(file_path, '/')"
    is_file = "n_bytes IS NOT NULL"
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    file_dfs = []
    n_files = 0
    while True:
        level_df = folders_df.mapInArrow(list_entries, "file_path string, n_bytes long")
        level_df, counts = materialize_counting(
            level_df, folders=is_folder, files=is_file
        )
        file_dfs = [*file_dfs, level_df.where(is_file)]
        n_files = n_files + counts["files"]
        if not counts["folders"]:
            return _repartition_paths(reduce(DataFrame.unionByName, file_dfs), n_files)
        folders_df = _repartition_paths(level_df.where(is_folder), counts["folders"])


def read_files(
    spark: SparkSession, folder: str, ending: str = ".csv", *, strict: bool = True
) -> DataFrame | None:
    """Read the relative `file_path`, `n_bytes` and `csv_text` of every file under `folder` with the suffix `ending`.

    `csv_text` preserves the file's raw bytes and is loaded only for rows that use it. Files must be smaller than 2 GB.
    If the folder is missing, raise when `strict` is set and return None otherwise.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        if strict:
            raise MissingTableError(f"there is no folder {folder}")
        return None
    uri = fs.outside_name(folder)

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for path in (path for paths in batches for path in paths.to_pylist()):
            with arrow_fs.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                yield pa.array([stream.readall()], pa.binary())

    files_df = _list_files(spark, uri).where(col("file_path").endswith(ending))
    return files_df.withColumn("csv_text", read_content("file_path").cast("string"))


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `csv_text` to its `file_path` under `folder`, on the executors. `folder` must not exist yet."""
    fs = FileSystem(files_df.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    uri = fs.make_folder(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} would lie outside {uri}")
                if "/" in path:
                    arrow_fs.create_dir(f"{root}/{path.rpartition('/')[0]}")
                with arrow_fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
        yield from ()

    contents_df = files_df.selectExpr("file_path", "binary(csv_text) AS content")
    contents_df.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def round_trip_files(files_df: DataFrame) -> DataFrame:
    """Write a DataFrame of files to a scratch folder and read them back with their original paths.

    The paths may not be valid on a file system, so they are URL-encoded and split into short segments for writing.
    Files are hash-partitioned into subfolders so that no single task has to list them all.
    """
    spark = files_df.sparkSession
    folder = f"{create_scratch_folder(spark)}/files"
    encoded_path = "replace(url_encode(file_path), '*', '%2A')"
    subfolder = (
        f"pmod(xxhash64(file_path), {spark.conf.get('spark.sql.shuffle.partitions')})"
    )
    safe_path = f"concat(string({subfolder}), '/=', regexp_replace({encoded_path}, '.{{{_MAX_NAME_LENGTH}}}', '$0/='), '.csv')"
    write_files(assign(files_df, file_path=safe_path), folder)
    original_path = "url_decode(regexp_replace(file_path, '^[0-9]+|/=|[.]csv$', ''))"
    return assign(read_files(spark, folder), file_path=original_path)
