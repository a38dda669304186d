"""Pack many small records into a few array-valued rows to reduce shuffle overhead.

A per-word record is smaller than Spark's per-row overhead. Each task therefore sends every shard
one row of array columns, which the receiving task unpacks into a flat table.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import ArrayType, StructType

from spotgrid.llm.arrays import changes, to_list_array


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``target_size``, to improve map-side combining."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_size = 0
            yield combined
    if buffered_size:
        yield pa.concat_batches(buffer)


def pack_by_shard(records: pa.RecordBatch, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per shard: ``shard``, followed by an array per input column."""
    # Downcast the shard ids, since narrower integer types sort faster.
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    sorted_records = records.take(order)
    shard_starts = np.flatnonzero(changes(shard_ids[order]))
    sizes = np.diff(shard_starts, append=len(order))
    arrays = {
        name: to_list_array(sorted_records[name], sizes)
        for name in records.schema.names
    }
    return pa.record_batch(
        {"shard": shard_ids[order[shard_starts]].astype(np.int32), **arrays}
    )


def packed_schema(record_ddl: str) -> StructType:
    """Return the output schema of :func:`pack_by_shard` for records with the given DDL schema."""
    schema = StructType().add("shard", "integer")
    for column in StructType.fromDDL(record_ddl):
        schema.add(column.name, ArrayType(column.dataType))
    return schema


def unpack_records(packed_rows: pa.Table) -> pa.Table:
    """Flatten rows produced by :func:`pack_by_shard` back into individual records."""
    return pa.table(
        {
            name: pc.list_flatten(packed_rows[name])
            for name in packed_rows.column_names[1:]
        }
    )


def group_by_shard(
    df: DataFrame, key: str, num_shards: int, batch_size: int
) -> GroupedData:
    """Pack a narrow DataFrame and group it by the integer column ``key`` modulo ``num_shards``."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_batches(batches, batch_size):
            yield pack_by_shard(records, records[key].to_numpy() % num_shards)

    return df.mapInArrow(pack_batches, packed_schema(df.schema.toDDL())).groupBy(
        "shard"
    )
