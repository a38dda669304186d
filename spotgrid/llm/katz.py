"""Score texts with a Katz (1987) backoff n-gram language model.

The count of an n-gram seen ``r`` times is scaled by the Good-Turing discount ``d(r)``. A context's
remaining probability mass goes to the words not seen after it, in proportion to their probability
in the next shorter context::

    P(w | u v) = d(r) r / count(u v)      if u v w is in the model
                 alpha(u v) P(w | v)      otherwise

``alpha`` normalizes each context to sum to exactly one. The mass left over from the unigrams is the
probability of the unknown word.

In log space, each recursion step adds two terms to a token's lower-order score: the ``alpha`` of
the longer context, and a correction if the longer n-gram is in the model. Both are stored with the
n-grams, so each step takes one lookup and is independent of the others. The most frequent n-grams
are broadcast and looked up map-side, which also removes the hot keys. The remaining n-grams are
joined with the model's tables.

N-grams are keyed by 64-bit hashes. Each order is counted in parts, partitioned by context, so that
each part can be normalized independently and its counts released as soon as it is in the model.
Texts are scored in several passes, one per hash range, which bounds the shuffle size.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spotgrid.llm.arrays import (
    changes,
    sizes_to_offsets,
    concat_ranges,
    split_text_batches,
)
from spotgrid.llm.frames import (
    StagingArea,
    select_id_and_text,
    skew_aware_join,
    top_count_threshold,
    scratch_tables,
    compute_shard_count,
    staged,
    total_text_bytes,
    written,
)
from spotgrid.llm.shards import (
    coalesce_batches,
    pack_by_shard,
    packed_schema,
    group_by_shard,
    unpack_records,
)
from spotgrid.llm.words import BYTES_PER_WORD, spaced_words
from spotgrid.sinks.files import MarkerFolder
from spotgrid.workspace import output_folder

# Number of n-grams a task holds in memory at once, and number of n-grams to broadcast.
_RECORDS_PER_SHARD = 500_000
_FREQUENT = 250_000
_SUMMARY_FILE = "_model.json"
# The end-of-text token, which also serves as the context of a text's first word.
_BOUNDARY_TOKEN_HASH = 0x2545F4914F6CDD1D

_MODEL_SCHEMA = (
    "key long, count long, correction double, backoff double, order int, part int"
)
# `text` is a hash of a row's id and text. Only the map-side sums populate `id` and `tokens`.
_SUMS_SCHEMA = "text long, known long, base double, weight double, id long, tokens long"


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    ``ngrams`` is a table partitioned by ``order`` and ``part``. For each n-gram it has the ``key``
    and ``count``, and the log10 of its ``correction`` and of its ``backoff`` weight.
    """

    ngrams: DataFrame
    order: int
    tokens: int
    vocabulary: int
    unknown_probability: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a completed model that :func:`fit_katz` wrote to ``folder``."""
        summary = json.loads(MarkerFolder(spark, folder).read(_SUMMARY_FILE))
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(folder), **summary)

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_broadcast_ngrams: int = 2 * _FREQUENT,
        passes: int = 3,
    ) -> DataFrame:
        """Return ``(id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

        ``score`` is the model's log10 probability of the whole text, and is always finite.
        ``base_score`` is the same for an add-one unigram baseline. ``n_known`` counts the tokens
        seen in training. Null text is treated as empty, so it has only the end-of-text token. Rows
        with a null id and duplicate rows are scored normally. Each text must fit in one task's
        memory. More ``passes`` use less scratch space and do not affect the scores.
        """
        spark = docs.sparkSession
        texts = select_id_and_text(docs, id_column, text_column)
        num_records = (
            max(self.order - 1, 1) * total_text_bytes(texts) / BYTES_PER_WORD
            + self.ngrams.count()
        )
        num_shards = compute_shard_count(
            spark, num_records / passes, _RECORDS_PER_SHARD
        )
        texts = texts.withColumn("hash", F.xxhash64("id", "text"))
        entries = self.ngrams.selectExpr(
            "key",
            "correction + backoff AS weight",
            "if(order = 1, count, 0) AS seen",
            "count",
        )
        copies, tokens = F.max("copies"), F.max("tokens")
        known, base, weight = (
            F.sum(name) / copies for name in ("known", "base", "weight")
        )
        split = _split_by_frequency(entries, max_broadcast_ngrams)
        with scratch_tables(spark) as stage, split as (frequent, rare):
            partial_sums = []
            for part in _Part.all(passes):
                requests = _build_lookup_requests(
                    texts, frequent, part, self.order, num_shards
                )
                rare_by_shard = group_by_shard(
                    rare.where(part.holds(F.col("key"))),
                    "key",
                    num_shards,
                    _RECORDS_PER_SHARD,
                )
                partial_sums.append(
                    stage(_resolve_lookup_requests(requests, rare_by_shard))
                )
            scores = (
                _union_all(partial_sums)
                .groupBy("text", "id")
                .agg(
                    F.sequence(F.lit(1), copies).alias("copies"),
                    tokens.alias("n_tokens"),
                    known.cast("long").alias("n_known"),
                    (
                        base - tokens * math.log10(self.tokens + self.vocabulary + 1)
                    ).alias("base_score"),
                    (weight + tokens * math.log10(self.unknown_probability)).alias(
                        "score"
                    ),
                )
            )
            scores = scores.withColumn("copies", F.explode("copies")).drop(
                "text", "copies"
            )
            return staged(scores.withColumnRenamed("id", id_column))


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    min_count: int = 1,
    max_discounted: int = 5,
    parts: int = 2,
    text_column: str = "text",
    folder: str | None = None,
) -> KatzModel:
    """Count the n-grams in ``docs`` and write the model to a new ``folder``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null
    text is treated as empty, and duplicate rows each count. With empty input, all words are unknown.

    Counts up to ``max_discounted`` are discounted. Multi-word n-grams seen fewer than ``min_count``
    times are pruned and their whole count goes to the backoff; by default none are. A context that
    would leave no probability mass for unseen words has its count increased by one. More ``parts``
    take more passes and less scratch space, and do not affect the scores.
    """
    if order < 1 or parts < 1:
        raise ValueError("order and parts must be at least 1")
    spark = docs.sparkSession
    folder = output_folder(spark, folder)
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    num_shards = compute_shard_count(
        spark, total_text_bytes(texts) / BYTES_PER_WORD / parts, _RECORDS_PER_SHARD
    )

    def write_partition(ngrams: DataFrame, length: int, part: int) -> None:
        backoff = F.coalesce("backoff", F.lit(0.0)) if length < order else F.lit(0.0)
        entries = ngrams.select("key", "count", "correction", backoff.alias("backoff"))
        written(entries, f"{folder}/order={length}/part={part}")

    with scratch_tables(spark) as stage:
        words = stage(_count_words(texts, num_shards))
        words, summary = _build_unigram_level(
            words.withColumn("kept", _discounted_count(words, max_discounted))
        )
        level = [words.where(part.holds(F.col("key"))) for part in _Part.all(parts)]
        for length in range(2, order + 1):
            lower_level, level, backoffs = level, [], []
            counts = _count_ngrams(
                texts, length, _union_all(lower_level), parts, num_shards, stage
            )
            discounted = F.when(
                F.col("count") >= min_count,
                _discounted_count(_union_all(counts), max_discounted),
            )
            for part, counts_df in enumerate(counts):
                ngrams, contexts = _normalize_ngrams(
                    counts_df.withColumn("kept", discounted), stage
                )
                backoffs.append(contexts)
                if length < order:
                    level.append(stage(ngrams))
                else:
                    write_partition(ngrams, length, part)
                stage.release(counts_df)
            for part, ngrams in enumerate(lower_level):
                write_partition(
                    ngrams.join(_union_all(backoffs).hint("merge"), "key", "left"),
                    length - 1,
                    part,
                )
        for part, ngrams in enumerate(level):
            write_partition(ngrams, order, part)
    MarkerFolder(spark, folder).write(
        _SUMMARY_FILE, json.dumps(summary | {"order": order})
    )
    return KatzModel.load(spark, folder)


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Compute Katz's discounts ``d(1)`` to ``d(max_discounted)`` from the n-gram count-of-counts.

    A count is not discounted if there are too few n-grams for a meaningful estimate.
    """
    num_ngrams = [count_of_counts.get(count, 0) for count in range(max_discounted + 2)]
    cutoff_ratio = (
        (max_discounted + 1) * num_ngrams[-1] / num_ngrams[1] if num_ngrams[1] else 1
    )
    discounts = [1.0] * max_discounted
    for count in range(1, max_discounted + 1):
        if num_ngrams[count] and cutoff_ratio < 1:
            ratio = (count + 1) * num_ngrams[count + 1] / (count * num_ngrams[count])
            if cutoff_ratio < ratio < 1:
                discounts[count - 1] = (ratio - cutoff_ratio) / (1 - cutoff_ratio)
    return discounts


class _Part(NamedTuple):
    """An inclusive range in an equal-width partitioning of the 64-bit hash space."""

    first: int
    last: int

    @classmethod
    def all(cls, count: int) -> list["_Part"]:
        edges = [2**64 * i // count - 2**63 for i in range(count + 1)]
        return [cls(first, end - 1) for first, end in zip(edges, edges[1:])]

    def holds(self, hashes: np.ndarray | Column) -> np.ndarray | Column:
        return (hashes >= self.first) & (hashes <= self.last)


class _TokenBatch:
    """A batch of texts as one flat token array, with boundary tokens around each text.

    ``keys[n - 1]`` holds the key of the n-gram that ends at each position.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = spaced_words(texts)
        self.sizes = words.sizes + 2
        self.offsets = sizes_to_offsets(words.sizes + 2)
        boundaries = words.offsets.repeat(2)[1:-1]
        self.keys = [
            np.insert(words.hashes.view(np.int64), boundaries, _BOUNDARY_TOKEN_HASH)
        ]
        while len(self.keys) < order:
            self.keys.append(_key(np.roll(self.keys[-1], 1), self.keys[-1]))

    def ends(self, length: int, mask: np.ndarray) -> np.ndarray:
        """Return the end positions in ``mask`` of n-grams within one text. Mutates ``mask``."""
        mask[
            concat_ranges(self.offsets[:-1], np.minimum(self.sizes, max(length - 1, 1)))
        ] = False
        return np.flatnonzero(mask)


def _key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context (all but the last word) and suffix (all but the first) into n-gram keys."""
    return contexts * 0x56E8FEB86659FD93 + suffixes


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


@contextmanager
def _split_by_frequency(
    ngrams: DataFrame, limit: int
) -> Iterator[tuple[Broadcast, DataFrame]]:
    """Yield a broadcast of up to ``limit`` most frequent n-grams, and a DataFrame of the rest."""
    is_frequent = F.col("count") >= top_count_threshold(ngrams, limit)
    frequent = ngrams.where(is_frequent).drop("count").toArrow().combine_chunks()
    frequent = ngrams.sparkSession.sparkContext.broadcast(frequent)
    try:
        yield frequent, ngrams.where(~is_frequent).drop("count")
    finally:
        frequent.destroy()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, and the sum of that key's counts."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    return order[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )


def _count_words(texts: DataFrame, num_shards: int) -> DataFrame:
    """Return ``(key, count)`` for every distinct token."""

    def extract_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = spaced_words(batch["text"]).hashes.view(np.int64)
        return pa.record_batch(
            {"key": np.append(words, np.full(len(batch), _BOUNDARY_TOKEN_HASH))}
        )

    def count_and_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in coalesce_batches(
            map(extract_tokens, split_text_batches(batches)), 4 * _RECORDS_PER_SHARD
        ):
            keys, counts = np.unique(tokens["key"], return_counts=True)
            yield pack_by_shard(
                pa.record_batch({"key": keys, "count": counts}), keys % num_shards
            )

    def merge_counts(rows: pa.Table) -> pa.Table:
        keys, counts = (column.to_numpy() for column in unpack_records(rows).columns)
        distinct, counts = _sum_by_key(keys, counts)
        return pa.table({"key": keys[distinct], "count": counts})

    sharded = texts.mapInArrow(count_and_shard, packed_schema("key long, count long"))
    return sharded.groupBy("shard").applyInArrow(merge_counts, "key long, count long")


def _count_ngrams(
    texts: DataFrame,
    length: int,
    lower_level: DataFrame,
    parts: int,
    num_shards: int,
    stage: StagingArea,
) -> list[DataFrame]:
    """Return a table of ``(key, context, count, lower)`` for each hash range of contexts.

    ``lower`` is the probability of an n-gram's suffix. N-grams are sharded by suffix to colocate
    them with it. Frequent suffixes are broadcast instead, and their n-grams spread over all shards.
    """

    def extract_ngrams(part: _Part, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _TokenBatch(batch["text"], length - 1)
        keys = tokens.keys[-1]
        ends = tokens.ends(length, np.roll(part.holds(keys), 1))
        return pa.record_batch({"context": keys[ends - 1], "suffix": keys[ends]})

    def count_and_shard(
        part: _Part, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent.value["key"].to_numpy())
        for occurrences in coalesce_batches(
            (extract_ngrams(part, batch) for batch in split_text_batches(batches)),
            _RECORDS_PER_SHARD,
        ):
            contexts, suffixes = (column.to_numpy() for column in occurrences.columns)
            keys = _key(contexts, suffixes)
            distinct, counts = _sum_by_key(keys, np.ones(len(keys), np.int8))
            is_frequent = index.get_indexer(suffixes[distinct]) >= 0
            ngrams = occurrences.take(distinct).append_column(
                "count", pa.array(counts, pa.int32())
            )
            yield pack_by_shard(
                ngrams,
                np.where(is_frequent, keys[distinct], suffixes[distinct]) % num_shards,
            )

    def merge_counts(rows: pa.Table, shard_entries: pa.Table) -> pa.Table:
        contexts, suffixes, counts = (
            column.to_numpy() for column in unpack_records(rows).columns
        )
        keys = _key(contexts, suffixes)
        distinct, counts = _sum_by_key(keys, counts)
        lookup = pa.concat_tables(
            [frequent.value, unpack_records(shard_entries)], promote_options="default"
        )
        positions = pd.Index(lookup["key"].to_numpy()).get_indexer(suffixes[distinct])
        columns = [
            keys[distinct],
            contexts[distinct],
            counts,
            lookup["probability"].take(positions),
        ]
        return pa.table(columns, ["key", "context", "count", "lower"])

    def count_part(part: _Part) -> DataFrame:
        schema = packed_schema("context long, suffix long, count int")
        sharded = texts.mapInArrow(partial(count_and_shard, part), schema).groupBy(
            "shard"
        )
        sharded = sharded.cogroup(
            group_by_shard(rare, "key", num_shards, _RECORDS_PER_SHARD)
        )
        return sharded.applyInArrow(
            merge_counts, "key long, context long, count long, lower double"
        )

    lower_level = lower_level.select("key", "probability", "count")
    with _split_by_frequency(lower_level, _FREQUENT) as (frequent, rare):
        return [stage(count_part(part)) for part in _Part.all(parts)]


def _discounted_count(counts_df: DataFrame, max_discounted: int) -> Column:
    """Return the discounted ``count``. ``counts_df`` must contain all n-grams of one order."""
    count_of_counts = (
        counts_df.where(F.col("count") <= max_discounted + 1)
        .groupBy("count")
        .agg(F.count("*"))
    )
    discounts = F.lit(
        [*good_turing_discounts(dict(count_of_counts.collect()), max_discounted), 1.0]
    )
    capped_count = F.least("count", F.lit(max_discounted + 1)).cast("int")
    return F.element_at(discounts, capped_count) * F.col("count")


def _build_unigram_level(words: DataFrame) -> tuple[DataFrame, dict]:
    """Return unigram probabilities, with corrections relative to the unknown word, and totals."""
    num_tokens, vocabulary_size, discounted_total = words.selectExpr(
        "coalesce(sum(count), 0)", "count(*)", "coalesce(sum(kept), 0)"
    ).first()
    total = num_tokens + (discounted_total >= num_tokens)
    unknown_probability = (total - discounted_total) / total
    level = words.withColumn("probability", F.col("kept") / total)
    level = level.withColumn(
        "correction", F.log10(F.col("probability") / unknown_probability)
    )
    return level, {
        "tokens": num_tokens,
        "vocabulary": vocabulary_size,
        "unknown_probability": unknown_probability,
    }


def _normalize_ngrams(
    ngrams: DataFrame, stage: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return the probabilities of n-grams with a non-null ``kept``, and the backoff weights."""
    contexts = stage(
        ngrams.groupBy("context")
        .agg(
            F.expr("sum(count) AS count"),
            F.expr("sum(coalesce(kept, 0)) AS all_kept"),
            F.expr("sum(if(kept IS NULL, 0, lower)) AS all_lower"),
        )
        .withColumn("count", F.expr("count + int(all_kept >= count)"))
        .selectExpr(
            "context", "count", "(count - all_kept) / count / (1 - all_lower) AS alpha"
        )
    )
    retained = ngrams.where("kept IS NOT NULL").withColumnRenamed("count", "seen")
    level = skew_aware_join(retained, contexts, ["context"], _FREQUENT).selectExpr(
        "key",
        "seen AS count",
        "kept / count AS probability",
        "log10(kept / count / (alpha * lower)) AS correction",
    )
    return level, contexts.selectExpr("context AS key", "log10(alpha) AS backoff")


def _weights(entries: pa.Table) -> dict[str, np.ndarray]:
    """Return each entry's contribution to a text's sums. Index -1, a lookup miss, adds zero."""
    unigram_counts, weights = (
        np.append(entries[name].to_numpy(), 0) for name in ("seen", "weight")
    )
    return {
        "known": np.minimum(unigram_counts, 1),
        "base": np.log10(unigram_counts + 1),
        "weight": weights,
    }


def _build_lookup_requests(
    texts: DataFrame, frequent: Broadcast, part: _Part, order: int, num_shards: int
) -> DataFrame:
    """Return each text's sums over frequent n-grams and its remaining keys, packed by shard."""
    schema = packed_schema(f"asker long, key long, {_SUMS_SCHEMA}")
    empty_table = to_arrow_schema(schema).empty_table()

    def lookup_and_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_entries = frequent.value.filter(
            part.holds(frequent.value["key"].to_numpy())
        )
        index = pd.Index(part_entries["key"].to_numpy())
        weights = _weights(part_entries)
        for group in coalesce_batches(
            batches, 4 * _RECORDS_PER_SHARD * BYTES_PER_WORD, lambda batch: batch.nbytes
        ):
            results = (
                _lookup_frequent_ngrams(batch, part, order, index, weights)
                for batch in split_text_batches([group])
            )
            sharded = [
                pa.table(pack_by_shard(records, records[name].to_numpy() % num_shards))
                for records, name in zip(
                    map(pa.concat_batches, zip(*results)), ("key", "text")
                )
            ]
            yield from pa.concat_tables(
                [empty_table, *sharded], promote_options="default"
            ).to_batches()

    return texts.mapInArrow(lookup_and_shard, schema)


def _lookup_frequent_ngrams(
    batch: pa.RecordBatch,
    part: _Part,
    order: int,
    index: pd.Index,
    weights: dict[str, np.ndarray],
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return requests for the n-grams missing from ``index``, and per-text sums over the rest."""
    tokens, keys, text_indices = _TokenBatch(batch["text"], order), [], []
    for length, level_keys in enumerate(tokens.keys, 1):
        ends = tokens.ends(length, part.holds(level_keys))
        keys.append(level_keys[ends])
        text_indices.append(
            np.arange(len(batch)).repeat(np.diff(ends.searchsorted(tokens.offsets)))
        )
    keys, text_indices = np.concatenate(keys), np.concatenate(text_indices)
    positions = index.get_indexer(keys)
    sums = {
        name: np.bincount(text_indices, values[positions], len(batch)).astype(
            values.dtype
        )
        for name, values in weights.items()
    }
    sums = {
        "text": batch["hash"],
        **sums,
        "id": batch["id"],
        "tokens": tokens.sizes - 1,
    }
    misses = np.flatnonzero(positions < 0)
    requests = {"asker": batch["hash"].take(text_indices[misses]), "key": keys[misses]}
    return pa.record_batch(requests), pa.record_batch(sums)


def _resolve_lookup_requests(requests: DataFrame, entries: GroupedData) -> DataFrame:
    """Resolve lookups and aggregate the sums per ``text``, across all ``copies`` of its row."""

    def resolve_shard(rows: pa.Table, shard_entries: pa.Table) -> pa.Table:
        shard_requests, shard_entries = unpack_records(
            rows.select(["shard", "asker", "key"])
        ), unpack_records(shard_entries)
        text_hashes, keys = (column.to_numpy() for column in shard_requests.columns)
        positions = pd.Index(shard_entries["key"].to_numpy()).get_indexer(keys)
        text_hashes, positions = text_hashes[positions >= 0], positions[positions >= 0]
        group_starts = np.flatnonzero(changes(text_hashes))
        sums = {
            name: np.add.reduceat(values[positions], group_starts)
            for name, values in _weights(shard_entries).items()
        }
        tables = [
            unpack_records(rows.drop(["asker", "key"])),
            pa.table({"text": text_hashes[group_starts], **sums}),
        ]
        return pa.concat_tables(tables, promote_options="default")

    partial_sums = (
        requests.groupBy("shard")
        .cogroup(entries)
        .applyInArrow(resolve_shard, _SUMS_SCHEMA)
    )
    return partial_sums.groupBy("text").agg(
        F.count("tokens").alias("copies"),
        *(F.max(name).alias(name) for name in ("id", "tokens")),
        *(F.sum(name).alias(name) for name in ("known", "base", "weight")),
    )
