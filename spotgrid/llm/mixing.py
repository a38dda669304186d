"""Resample the sources of a corpus to target weights using Poisson replication.

Each document is repeated a Poisson-distributed number of times, with its source's ``rate`` (target
size divided by actual size) as the mean. The count is derived from the document's hash, so sampling
never has to group, sort or index a source, however large, and task retries produce the same rows.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.arrays import changes
from spotgrid.llm.frames import get_shuffle_partitions, staged, unique_column_name
from spotgrid.operators.tuning import broadcast_if_few
from spotgrid.workspace import create_small_df

# Documents with more copies than this are replicated across multiple tasks.
_COPIES_PER_TASK = 1000


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    budget: float | None = None,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the repetition rate that each source needs to reach its target weight.

    Returns ``(source, size, weight, rate)``. Sizes and ``budget`` are in characters, and the budget
    defaults to the corpus size. ``weights`` are relative: omitted sources get zero weight, and the
    weight of a source with no text is redistributed among the others. Without ``weights``, each
    source is weighted by ``size ** (1 / temperature)``. A null source is treated like any other
    source, and null text counts as empty.
    """
    if temperature <= 0:
        raise ValueError("The temperature must be positive")
    if not all(
        0 <= value < math.inf for value in [budget or 0, *(weights or {}).values()]
    ):
        raise ValueError("The budget and the weights must be finite and not negative")
    size = F.coalesce(F.sum(F.length(text_column)), F.lit(0)).alias("size")
    sizes = docs.groupBy(F.col(source_column).cast("string").alias("source")).agg(size)
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_df(
            docs.sparkSession, "name string, weight double", weight_rows
        )
        sizes = sizes.join(weights_df, F.expr("source <=> name"), "left").drop("name")
    sizes = staged(
        sizes.withColumn("weight", F.expr("if(size > 0, coalesce(weight, 0), 0)"))
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    weight = F.col("weight") / (total_weight or 1.0)
    rate = F.try_divide(
        weight * F.lit(total_size if budget is None else budget), "size"
    )
    return sizes.withColumns({"weight": weight, "rate": F.coalesce(rate, F.lit(0.0))})


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Resample ``docs`` by source and return the rows, with all columns, in a global random order.

    ``rates`` needs ``source`` and ``rate`` columns, as returned by :func:`compute_repetition_rates`.
    Sources missing from it are dropped. Two columns are added, or replaced if already present:
    ``copy`` is the zero-based index of each copy of a row, and ``shuffle_key`` is the sort key of
    the result. Sampling depends only on the seed, id and text, so duplicate rows get the same copy
    count. The id and text may be null.
    """
    source_key, rate_col, hash_col, count_col, start_col = (
        unique_column_name(docs, name)
        for name in ("of_source", "rate", "draw", "count", "first")
    )
    num_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    rates = (
        rates.filter("rate > 0")
        .selectExpr("string(source)", "double(rate)")
        .toDF(source_key, rate_col)
    )
    join_condition = F.col(source_column).cast("string").eqNullSafe(F.col(source_key))
    with_counts = (
        docs.join(broadcast_if_few(rates, num_sources), join_condition)
        .withColumn(
            hash_col,
            F.xxhash64(F.lit(seed), F.col(id_column).cast("long"), text_column),
        )
        .withColumn(
            count_col,
            poisson_quantile(_hash_to_unit_interval(F.col(hash_col)), F.col(rate_col)),
        )
    )
    last_copy = F.col(count_col) - 1
    chunk_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_TASK))
    )
    chunks = with_counts.withColumn(start_col, F.explode(chunk_starts))
    if (max_rate or 0) > _COPIES_PER_TASK:
        chunks = chunks.repartition(
            get_shuffle_partitions(docs.sparkSession), hash_col, start_col
        )
    copy_indices = F.sequence(
        start_col, F.least(last_copy, F.col(start_col) + _COPIES_PER_TASK - 1)
    )
    return (
        chunks.withColumn("copy", F.explode(copy_indices))
        .withColumn("shuffle_key", F.xxhash64(hash_col, "copy"))
        .drop(source_key, rate_col, hash_col, count_col, start_col)
        .orderBy("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF reaches ``probability``, for a positive mean."""

    @F.arrow_udf("long")
    def quantiles(probabilities: pa.Array, means: pa.Array) -> pa.Array:
        probabilities = probabilities.to_numpy()
        means = means.to_numpy()
        counts = np.zeros(len(means), np.int64)
        order = np.argsort(means)
        for rows in np.split(order, np.flatnonzero(changes(means[order])))[1:]:
            min_count, cdf = _poisson_cdf(means[rows[0]])
            counts[rows] = min_count + np.searchsorted(cdf, probabilities[rows])
        return pa.array(counts)

    return quantiles(probability, mean)


def _poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return ``(min_count, cdf)``, truncating tails that are negligible at double precision."""
    half_width = 10 * math.sqrt(mean) + 20
    min_count = max(0, math.floor(mean - half_width))
    log_ratios = np.log(mean) - np.log(
        np.arange(min_count + 1, math.ceil(mean + half_width))
    )
    log_masses = np.concatenate(([0.0], np.cumsum(log_ratios)))
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return min_count, cumulative / cumulative[-1]


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52
