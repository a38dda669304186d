"""Shared storage for intermediate results, so that they survive executor failures."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="spotgrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return a job's output folder: ``chosen`` if set, or a unique path in shared storage."""
    return chosen or f"{shared_folder(spark).rstrip('/')}/spotgrid-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize as Parquet; prefer this to :func:`checkpoint` for large DataFrames and loops.

    Setup takes longer, but the result is compressed, supports column pruning, and gives the
    optimizer its actual size, whereas a checkpoint inherits an estimate that grows each iteration.
    """
    folder = output_folder(frame.sparkSession)
    frame.write.parquet(folder, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow so that its plan needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are returned in order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
