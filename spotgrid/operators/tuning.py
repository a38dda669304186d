"""Small guards that keep a plan efficient where the optimizer's defaults would not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# For narrow rows such as zone-days: about 60 MB as a hash table on each executor.
MAX_BROADCAST_ROWS = 1_000_000


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    The optimizer copies a plain column's expression into later filters and array functions, where
    it may run again for every element. It does not look through a generator, so the columns are
    passed through one that yields a single row.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    kept = (name for name in frame.columns if name not in columns)
    return frame.select(*kept, F.inline(F.array(values)))


def broadcast_if_few(frame: DataFrame, row_count: int) -> DataFrame:
    """Have a narrow frame broadcast if its counted rows allow that, and shuffled if not."""
    return (
        F.broadcast(frame) if row_count <= MAX_BROADCAST_ROWS else frame.hint("merge")
    )


def join_skewed(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows in which one key may be very frequent to an aggregate by that same key.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle,
    and an aggregate's own partitioning would be reused instead. Hiding it costs one more shuffle of
    the small side, and nothing if that side is broadcast.
    """
    return rows.join(compute_once(per_key, **{key: F.col(key)}), key, how)
