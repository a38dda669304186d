"""Group narrow rows into *bundles*: one row per key, with an array for each remaining column.

Aggregating over structs or into lists sorts all of a task's rows on both sides of the shuffle, and
shuffles the key with every row. Instead, each task pre-aggregates its rows batch by batch into
*partial bundles*, which Spark shuffles and sorts for a streaming merge by key. The result does not
depend on row order, but input that is clustered by key produces fewer partial bundles.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of entries a task holds in memory at once, in addition to its largest bundle.
ENTRIES_PER_BATCH = 100_000
# Sorting this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BundleSpec:
    """Defines how rows are grouped into bundles. Nulls compare equal to each other and sort first.

    Attributes:
        keys: The grouping columns that identify a bundle.
        entry: The columns that identify and sort the entries within a bundle.
        rank: The columns used to deduplicate an entry's rows; the highest-ranked row is kept.
        folds: Additional columns, each mapped to the ufunc that aggregates its non-null values,
            such as ``np.add`` or ``np.minimum``.
        entries_at_once: The batch size in entries. Does not affect the result.
        defaults: A fallback column name or integer for ``folds`` columns missing from the input.
            Applied inside the tasks, which is cheaper than sending the values with every row.
    """

    keys: Sequence[str]
    entry: Sequence[str]
    rank: Sequence[str] = ()
    folds: Mapping[str, np.ufunc] = field(default_factory=dict)
    entries_at_once: int = ENTRIES_PER_BATCH
    defaults: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def arrays(self) -> list[str]:
        """Names of the columns that are collected into arrays."""
        return [*self.entry, *self.rank, *self.folds]

    def bundle(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Group rows into one bundle per key using a single shuffle."""
        return self.merge(self.shuffle(self.pack(df), tasks))

    def summarize(
        self,
        df: DataFrame,
        summary_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Bundle the rows and apply ``summary_fn`` to each batch of bundles in the merge tasks."""
        partials = self.shuffle(self.pack(df)).sortWithinPartitions(*self.keys)
        return partials.mapInArrow(
            lambda batches: map(summary_fn, self._merged(batches)), schema
        )

    def pack(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate rows into partial bundles without shuffling. Keys may repeat."""
        missing_columns = {
            name: default
            for name, default in self.defaults.items()
            if name not in df.columns
        }
        for name, default in missing_columns.items():
            default_col = (
                F.col(default)
                if isinstance(default, str)
                else F.lit(default).cast("long")
            )
            df = df.withColumn(name, default_col)
        df = df.select(*self.keys, *self.arrays)
        schema = StructType()
        for column in df.schema:
            schema.add(
                column.name,
                (
                    column.dataType
                    if column.name in self.keys
                    else ArrayType(column.dataType)
                ),
            )
        return df.drop(*missing_columns).mapInArrow(self._packed, schema)

    def shuffle(self, partials: DataFrame, tasks: int | None = None) -> DataFrame:
        """Repartition partial bundles by key into ``tasks`` partitions, or let Spark size them."""
        return (
            partials.repartition(tasks, *self.keys)
            if tasks
            else partials.repartition(*self.keys)
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial bundles into one bundle per key. No key may span multiple partitions."""
        partials = partials.select(*self.keys, *self.arrays).sortWithinPartitions(
            *self.keys
        )
        return partials.mapInArrow(self._merged, partials.schema)

    def unpack(self, bundles: DataFrame) -> DataFrame:
        """Explode complete or partial bundles into one row per entry."""
        first_array, *other_arrays = self.arrays
        entries = bundles.select(
            *self.keys,
            *other_arrays,
            F.posexplode(first_array).alias("place", first_array),
        )
        values = (F.get(name, "place").alias(name) for name in other_arrays)
        return entries.select(*self.keys, first_array, *values)

    def _packed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, self.entries_at_once):
            keys = batch.select(list(self.keys))
            run_starts = np.flatnonzero(opens_run(keys))
            run_lengths = np.diff(run_starts, append=len(batch))
            values = [self._values(batch, name) for name in self.arrays]
            yield self._settled(keys.take(run_starts), run_lengths, values)

    def _values(self, batch: pa.RecordBatch, name: str) -> pa.Array:
        source = name if name in batch.column_names else self.defaults[name]
        return (
            batch[source] if isinstance(source, str) else pa.repeat(source, len(batch))
        )

    def _merged(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for chunk in slice_by_size(
                batch, list_lengths(batch[self.entry[0]]), self.entries_at_once
            ):
                partials = pa.concat_batches(
                    [*(partial.cast(chunk.schema) for partial in pending), chunk]
                )
                keys = partials.select(list(self.keys))
                run_lengths = list_lengths(partials[self.entry[0]])
                bundles = self._settled(
                    keys,
                    run_lengths,
                    [partials[name].flatten() for name in self.arrays],
                )
                pending = [bundles[-1:]]
                if len(bundles) > 1:
                    yield bundles[:-1]
        yield from pending

    def _settled(
        self, keys: pa.RecordBatch, run_lengths: np.ndarray, values: list[pa.Array]
    ) -> pa.RecordBatch:
        """Build sorted, deduplicated bundles from runs of ``values``, given their keys and lengths."""
        key_order = _sort_indices(keys)
        is_new_key = opens_run(keys.take(key_order))
        bundle_ids = np.empty(len(keys), np.int32)
        bundle_ids[key_order] = np.cumsum(is_new_key)
        rows = pa.record_batch(
            [np.repeat(bundle_ids, run_lengths), *values], ["bundle", *self.arrays]
        )
        rows = rows.take(
            _sort_indices(rows.select(["bundle", *self.entry, *self.rank]))
        )
        entry_starts = np.flatnonzero(opens_run(rows.select(["bundle", *self.entry])))
        top_ranked = rows.take(np.append(entry_starts[1:], len(rows)) - 1)
        offsets = np.cumsum(np.bincount(top_ranked["bundle"]), dtype=np.int32)
        bundles = keys.take(key_order[is_new_key])
        for name in self.arrays:
            reducer = self.folds.get(name)
            entries = (
                _reduce_runs(rows[name], entry_starts, reducer)
                if reducer
                else top_ranked[name]
            )
            bundles = bundles.append_column(
                name, pa.ListArray.from_arrays(offsets, entries)
            )
        return bundles


def estimate_sort_partitions(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate the partitions needed to sort ``df``, counting its rows if no count is given.

    Spark sizes partitions by the bytes of the partial bundles, not by the rows they explode into.
    """
    row_count = df.count() if row_count is None else row_count
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        row_count // ENTRIES_PER_BATCH + 1,
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), min_partitions)


def opens_run(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.arange(len(batch)) == 0
    for column in batch.columns:
        current, previous = column[1:], column[:-1]
        changed = pc.not_equal(current, previous)
        if changed.null_count:
            changed = pc.coalesce(
                changed, pc.xor(current.is_null(), previous.is_null())
            )
        is_run_start[1:] |= changed.to_numpy(zero_copy_only=False)
    return is_run_start


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``sizes``, excluding each last row, sum to under ``limit``."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _sort_indices(batch: pa.RecordBatch) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in batch.column_names]
    return pc.sort_indices(batch, sort_keys, null_placement="at_start").to_numpy()


def _reduce_runs(
    values: pa.Array, run_starts: np.ndarray, reducer: np.ufunc
) -> pa.Array:
    """Aggregate the non-null values of each run, returning null for all-null runs."""
    if not values.null_count:
        return pa.array(reducer.reduceat(values.to_numpy(), run_starts), values.type)
    counts = np.add.reduceat(
        values.is_valid().to_numpy(zero_copy_only=False), run_starts, dtype=int
    )
    has_values = counts > 0
    results = reducer.reduceat(
        values.drop_null().to_numpy(), (np.cumsum(counts) - counts)[has_values]
    )
    return pa.array(results, values.type).take(
        pa.array(np.cumsum(has_values) - 1, mask=~has_values)
    )
