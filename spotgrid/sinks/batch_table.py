"""A Parquet table updated through named batches, each committed atomically and exactly once.

Spark's partition overwrite removes the old files before the new ones are in place, so a failure
mid-merge loses rows. Here a batch writes the affected partitions to a new folder, then publishes a
small commit file listing every partition's folders. Until then readers see the previous snapshot.
Nothing is deleted; :meth:`BatchTable.live_folders` tells a retention job what to keep.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotgrid.sinks.files import MarkerFolder
from spotgrid.workspace import create_small_df

SMALL_PARTITION_COUNT = 8

Folders = dict[str, list[str]]


class ChangeSet(NamedTuple):
    """The rows that a batch kept, replaced and wrote."""

    kept: DataFrame
    replaced: DataFrame
    written: DataFrame


class BatchTable:
    """A single-writer table with idempotent writes: repeating a committed batch name is a no-op.

    Args:
        spark: The Spark session used for reads.
        path: The table's root folder.
        schema: The table schema, as a DDL string.
        partition_by: A non-null date expression derived from each row, such as its month. A merge
            reads and rewrites only the affected partitions.
        sort_by: The sort columns within each file, which let scans skip row groups.
        layout: The name of the partitioning scheme. Opening the table with a different layout is
            an error.
    """

    _DATA_FOLDER = "data"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
        layout: str = "default",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._layout = layout
        self._commits = MarkerFolder(spark, f"{path}/commits")

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [_parse_batch_name(commit) for commit in self._commits.names()]

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in ``df``, or None (all) if the table is unpartitioned."""
        if self._partition_by is None:
            return None
        return [
            str(row[0]) for row in df.select(self._partition_by).distinct().collect()
        ]

    def live_folders(
        self, partitions: Sequence[str] | None = None, version: int | None = None
    ) -> list[str]:
        """Return the data folders of the given partitions after ``version`` batches.

        Defaults to all partitions and the latest version.
        """
        return [
            f"{self._path}/{folder}"
            for partition, folders in self._folders(
                self._commits.names()[:version]
            ).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later batches."""
        return self._read(self.live_folders(partitions))

    def change(self, batch_name: str) -> ChangeSet:
        """Return the :class:`ChangeSet` of a committed batch."""
        return ChangeSet(*map(self._read, self._changed_folders(batch_name)))

    def partitions_written(self, batch_name: str) -> list[str]:
        """Return the partitions that a committed batch wrote rows to."""
        commits = self._commits.names()
        version = self.batches().index(batch_name)
        before = self._folders(commits[:version])
        after = self._folders(commits[: version + 1])
        return [
            partition
            for partition in after
            if after[partition] != before.get(partition)
        ]

    def append(
        self,
        df: DataFrame,
        batch_name: str,
        target_partitions: Sequence[str] | None = None,
    ) -> None:
        """Append rows. Passing their ``target_partitions`` may avoid a shuffle."""
        self._commit(df, batch_name, [], target_partitions)

    def merge(
        self,
        df: DataFrame,
        batch_name: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        if batch_name not in self.batches():
            affected_partitions = self.partitions_of(df)
            self.overwrite(
                merge_fn(self.read(affected_partitions), df),
                batch_name,
                affected_partitions,
            )

    def upsert(self, df: DataFrame, batch_name: str, keys: list[str]) -> None:
        """Insert rows, replacing any existing rows with the same keys."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, keys, "left_anti").unionByName(
                updates_df.select(existing_df.columns)
            )

        self.merge(df, batch_name, merge_by_key)

    def compact(self) -> None:
        """Compact the small files left by repeated appends into a few large ones."""
        self.overwrite(self.read(), f"compact-{uuid.uuid4().hex}")

    def overwrite(
        self, df: DataFrame, batch_name: str, partitions: Sequence[str] | None = None
    ) -> None:
        """Atomically drop the given partitions (default: all) and write ``df``."""
        self._commit(df, batch_name, partitions, partitions)

    def _commit(
        self,
        df: DataFrame,
        batch_name: str,
        dropped_partitions: Sequence[str] | None,
        target_partitions: Sequence[str] | None,
    ) -> None:
        commits = self._commits.names()
        if batch_name in map(_parse_batch_name, commits):
            return
        folders = {
            partition: partition_folders
            for partition, partition_folders in self._folders(commits).items()
            if dropped_partitions is not None and partition not in dropped_partitions
        }
        for partition, folder in self._write(df, target_partitions).items():
            folders.setdefault(partition, []).append(folder)
        if self._commits.names() != commits:
            raise RuntimeError(
                f"Another writer changed {self._path} during batch {batch_name}"
            )
        manifest = json.dumps({"layout": self._layout, "folders": folders})
        self._commits.write(
            f"{len(commits):09d}-{quote(batch_name, safe='')}.json", manifest
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            return self._spark.read.schema(self._schema).parquet(*folders)
        return create_small_df(self._spark, self._schema, [])

    def _write(self, df: DataFrame, partitions: Sequence[str] | None) -> dict[str, str]:
        attempt_folder = f"{self._DATA_FOLDER}/{uuid.uuid4().hex}"
        partition_col = (
            F.lit("all") if self._partition_by is None else self._partition_by
        )
        df = df.select(*self._columns, partition_col.alias("part"))
        # Every task writes one file per partition, so rebalance first unless the partition count
        # is known to be small. Rebalancing also splits large partitions across several tasks.
        has_few_partitions = 0 < len(partitions or ()) <= SMALL_PARTITION_COUNT
        if self._partition_by is not None and not has_few_partitions:
            df = df.hint("rebalance", "part")
        sorted_df = df.sortWithinPartitions("part", *self._sort_by)
        sorted_df.write.partitionBy("part").parquet(f"{self._path}/{attempt_folder}")
        names = MarkerFolder(self._spark, f"{self._path}/{attempt_folder}").names()
        return {
            name.removeprefix("part="): f"{attempt_folder}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _changed_folders(self, batch_name: str) -> list[list[str]]:
        """Return the kept, replaced and written folders of a batch's :class:`ChangeSet`."""
        version = self.batches().index(batch_name)
        before = set(self.live_folders(version=version))
        after = set(self.live_folders(version=version + 1))
        return [
            sorted(folders)
            for folders in (before & after, before - after, after - before)
        ]

    def _folders(self, commits: list[str]) -> Folders:
        if not commits:
            return {}
        manifest = json.loads(self._commits.read(commits[-1]))
        if manifest["layout"] != self._layout:
            raise ValueError(
                f"{self._path} is laid out by {manifest['layout']}, not {self._layout}"
            )
        return manifest["folders"]


def _parse_batch_name(commit: str) -> str:
    return unquote(commit.partition("-")[2].removesuffix(".json"))
