"""File sources: optional tables and a folder of image files.

``optional_scan`` reads a table that may not exist yet (a first run has no
previous manifest): a missing path reads as an empty DataFrame with the given
schema, while any other read error still fails. ``asset_scan`` lists and reads
image files on the executors, so neither their names nor their bytes pass through
the driver. ``asset_sink`` writes such a folder, again on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` (a local path or any URI Spark can read); None when it doesn't exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None


def optional_scan(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Read ``path`` with ``schema``; a path that does not exist gives no rows."""
    try:
        return spark.read.format(fmt).schema(schema).options(**options).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


#: Characters of a slug that go into one file or folder name; file systems take 255 bytes.
NAME_PIECE = 200
#: Folders that images are spread over, so that no task has to list them all.
SPREAD = 256
#: Bytes of files that a task holds at once, a longer file aside.
READ_BYTES = 8 << 20


def asset_file(slug: Column, extension: str = ".png") -> Column:
    """Where a folder keeps the image of ``slug``: under its own name, escaped where a file can't have it.

    Of a long slug all pieces but the last are folders, whose names end in ``~``.
    """
    escaped = F.url_encode(slug)
    for mark, code in (("+", "%20"), (".", "%2E"), ("_", "%5F"), ("*", "%2A")):  # Spark takes names that begin with . or _ for hidden
        escaped = F.replace(escaped, F.lit(mark), F.lit(code))
    pieces = F.regexp_replace(escaped, f"(.{{{NAME_PIECE}}})(?=.)", "$1~/")
    return F.concat(F.when(escaped == "", F.lit("~")).otherwise(pieces), F.lit(extension))


def asset_sink(images: DataFrame, folder: str) -> int:
    """Writes every row of ``images`` (slug, content) as a file in one of ``SPREAD`` folders under ``folder``; returns how many.

    ``folder`` must be one that Arrow can open on the executors. A task that runs again writes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        made = set()
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                path = f"{root}/{file}"
                parent = os.path.dirname(path)
                if parent not in made:
                    system.create_dir(parent, recursive=True)
                    if len(made) < 2 * SPREAD:
                        made.add(parent)
                with system.open_output_stream(path, compression=None) as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(batch)], pa.int64())})

    place = F.pmod(F.xxhash64("slug"), F.lit(SPREAD)).cast("string")
    files = images.where(F.col("slug").isNotNull()).select(F.concat(place, F.lit("/"), asset_file(F.col("slug"))).alias("file"), "content")
    return files.mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _files_below(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size, modified) of every file under ``folder``, whose sub-folders are listed by different tasks.

    As in Spark's readers, files and folders that begin with . or _ are hidden.
    """
    _, root = fs.FileSystem.from_uri(folder)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            found = [x for x in system.get_file_info(fs.FileSelector(path)) if not x.base_name.startswith((".", "_"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.path for x in found], pa.string()), pa.array([x.type == fs.FileType.Directory for x in found], pa.bool_()),
                 pa.array([x.size for x in found], pa.int64()), pa.array([x.mtime for x in found], pa.timestamp("us", "UTC"))],
                ["path", "is_folder", "size", "modified"])

    folders, files = spark.createDataFrame([(root,)], "path string"), []
    while not folders.isEmpty():
        level = folders.repartition(tasks).mapInArrow(entries, "path string, is_folder boolean, size long, modified timestamp").checkpoint(eager=True)
        files.append(level.where("NOT is_folder").drop("is_folder"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, files)


def asset_scan(spark: SparkSession, folder: str, glob: str = "*.png", extension: str = ".png") -> DataFrame:
    """(slug, path, content, size, modified) for every file under ``folder`` whose name matches ``glob``.

    The slug is the file name without ``extension``, as ``asset_file`` gives it. ``folder`` must be one that
    Arrow can open on the executors.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            batch = batch.filter(pa.array([fnmatchcase(os.path.basename(path), glob) for path in batch.column("path").to_pylist()], pa.bool_()))
            start, held = 0, []
            for at, path in enumerate(batch.column("path").to_pylist()):
                with system.open_input_stream(path, compression=None) as file:
                    held.append(file.read())
                if at + 1 == batch.num_rows or sum(map(len, held)) >= READ_BYTES:
                    yield pa.RecordBatch.from_arrays([*batch.slice(start, len(held)).columns, pa.array(held, pa.binary())], [*batch.schema.names, "content"])
                    start, held = at + 1, []

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = _files_below(spark, folder).repartition(tasks).mapInArrow(read, "path string, size long, modified timestamp, content binary")
    file = F.regexp_extract(F.col("path"), r"((?:[^/]*~/)*[^/]+)$", 1)
    name = F.regexp_replace(F.when(file.endswith(extension), file.substr(F.lit(1), F.length(file) - len(extension))).otherwise(file), "~/?", "")
    slug = F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
    return files.select(slug.alias("slug"), "path", "content", "size", "modified")
