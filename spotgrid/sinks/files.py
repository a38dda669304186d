"""Versioned outputs that reruns supersede without deletes, on any Spark-supported file system."""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotgrid.workspace import create_small_df

_MAX_CONCURRENT_RENAMES = 32


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new version of a Parquet table and read it back."""
    with VersionedOutput(frame.sparkSession, path).new() as folder:
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table."""
    return spark.read.parquet(VersionedOutput(spark, path).latest())


def rename_text_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Change the extension of the ``.txt`` files that Spark's text writer left under ``folder``.

    Object stores rename by copying, so files are renamed concurrently as they are listed.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def iter_text_files(parent: str) -> Iterator[str]:
        listing = fs.listStatusIterator(hadoop_path(parent))
        while listing.hasNext():
            status = listing.next()
            path = status.getPath().toString()
            if status.isDirectory():
                yield from iter_text_files(path)
            elif path.endswith(".txt"):
                yield path

    def rename(path: str) -> None:
        if not fs.rename(
            hadoop_path(path), hadoop_path(path.removesuffix("txt") + extension)
        ):
            raise OSError(f"Could not give {path} the extension {extension}")

    paths = iter_text_files(folder)
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        while chunk := list(islice(paths, _MAX_CONCURRENT_RENAMES)):
            list(pool.map(rename, chunk))


class VersionedOutput:
    """A single-writer output that stores each version in its own numbered folder.

    A version is committed once it has a marker under ``_finished``. Readers therefore never see a
    partial write, a failure leaves the previous version in place, and a wrong path destroys no
    data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._finished = MarkerFolder(spark, f"{path}/_finished")

    def folders(self) -> list[str]:
        """Return the folders of the committed versions, oldest first."""
        return [f"{self._path}/{name}" for name in self._finished.names()]

    def glob(self) -> str:
        """Return a glob matching all committed versions, for readers that take a single path."""
        return f"{self._path}/{{{','.join(self._finished.names())}}}"

    def newest_partitions(self, partition_col: str) -> list[str]:
        """Return the latest folder for each value of a low-cardinality partition column."""
        latest_folders = {
            name: f"{folder}/{name}"
            for folder in self.folders()
            for name in MarkerFolder(self._spark, folder).names()
            if name.startswith(f"{partition_col}=")
        }
        return list(latest_folders.values())

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been written to {self._path}")
        return folders[-1]

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an error."""
        name = f"{len(self._finished.names()):06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self._path}/{name}"
        self._finished.write(name)


class AppendOnlyTable:
    """An append-only Parquet table of numbered batches, each committed atomically.

    An append neither reads nor lists existing batches, so its cost is independent of their number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._finished = MarkerFolder(spark, f"{path}/_finished")

    def batches(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch ID."""
        names = self._finished.names()
        return {int(name.partition("-")[0]): f"{self._path}/{name}" for name in names}

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back. ``batch_id`` must not already be in use."""
        name = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        df.select(StructType.fromDDL(self._schema).names).write.parquet(
            f"{self._path}/{name}"
        )
        self._finished.write(name)
        return self._read([f"{self._path}/{name}"])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches committed so far."""
        folders = self.batches()
        return self._read(
            [
                folders[batch_id]
                for batch_id in (folders if batch_ids is None else batch_ids)
            ]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if folders:
            return self._spark.read.schema(self._schema).parquet(*folders)
        return create_small_df(self._spark, self._schema, [])


class MarkerFolder:
    """A folder of small text files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path_type(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted file names, excluding hidden files."""
        if not self._files.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether a file exists."""
        return self._files.exists(self._path_type(self._folder, name))

    def read(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._files.open(self._path_type(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str = "") -> None:
        """Publish a new file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._path_type(self._folder, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_type(self._folder, name)
        ):
            raise OSError(f"Could not publish {name} in {self.path}")
