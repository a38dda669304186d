"""Find a passage's source among all earlier texts that share its signatures.

The first text with a signature may contain a different variant of the passage, or only part of it.
Subsequences that still have unmatched words are therefore queried against the other candidates.
Queries and candidates are shuffled as fixed-size excerpts centered on the signature, which aligns
them.

* A pair that collides under ``k`` hash functions must collide outside the query's ``k - 1`` largest
  buckets. Those buckets are skipped (prefix filtering), which excludes the most common signatures.
* Identical excerpts are deduplicated to the earliest text, and skewed signatures are split into
  tiles.
* Within a tile, a :mod:`shingle index <spotgrid.llm.excerpts>` keeps only the candidates that could
  match another word, and these are verified in order until none remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.arrays import (
    changes,
    flattened,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from spotgrid.llm.excerpts import Excerpts, between, find_matches
from spotgrid.llm.frames import StagingArea, compute_shard_count
from spotgrid.operators.tuning import broadcast_if_few

if TYPE_CHECKING:
    from spotgrid.llm.passages import PassageSearchConfig

_TILE_SIDE = 2000
_MIN_TILE_SIZE = 250
_EXCERPTS_PER_SHARD = 20_000
_WORDS_PER_BATCH = 1 << 17

# `start` is the excerpt's word offset in its text. Positions outside `begin:end` are padding.
_EXCERPT_SCHEMA = (
    "signature long, id long, digest long, start long, begin long, end long, "
    "words binary, uncut binary"
)
_WINDOW_FIELDS = ("signature", "crowd", "centre", "first", "last")
_PASSAGE_FIELDS = ("id", "digest", "start", "end", "source")


def build_query_excerpts(
    contested: DataFrame,
    words: DataFrame,
    passages: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Build query excerpts for the ``contested`` windows that ``passages`` leave unresolved.

    ``words`` contains ``(id, key, words)`` for each text.
    """
    matched_spans = passages.groupBy("key.id").agg(
        F.expr("collect_list((key.digest, start, end)) AS cuts")
    )
    texts = _join_windows(words, contested).join(
        matched_spans.hint("merge"), "id", "left"
    )
    texts = texts.withColumn("cuts", F.expr("filter(cuts, cut -> cut.digest = digest)"))
    return texts.mapInArrow(partial(_extract_excerpts, search), _EXCERPT_SCHEMA)


def build_candidate_excerpts(
    windows: DataFrame,
    words: DataFrame,
    queries: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Build the distinct excerpts around the queried signatures, each with its earliest text ID."""
    query_signatures = broadcast_if_few(
        queries.select("signature").distinct(), queries.count()
    )
    candidate_windows = windows.join(
        query_signatures, "signature", "left_semi"
    ).withColumn("crowd", F.lit(0))
    return (
        _join_windows(words, candidate_windows)
        .mapInArrow(partial(_extract_excerpts, search), _EXCERPT_SCHEMA)
        .groupBy("signature", "begin", "end", "words")
        .agg(F.min("id").alias("id"))
    )


def find_variant_passages(
    queries: DataFrame,
    candidates: DataFrame,
    search: PassageSearchConfig,
    stage: StagingArea,
) -> DataFrame:
    """Return ``(key, start, end, source)`` for passages where earlier candidates match more words."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            yield _compare_excerpts(pa.Table.from_batches(partition), search)

    tiles = _partition_into_tiles(
        queries.unionByName(candidates, allowMissingColumns=True), stage
    )
    passages = tiles.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in _PASSAGE_FIELDS)
    )
    return passages.selectExpr("struct(id, digest) AS key", "start", "end", "source")


def _join_windows(words: DataFrame, windows: DataFrame) -> DataFrame:
    windows_by_id = windows.groupBy("id").agg(
        F.collect_list(F.struct(*_WINDOW_FIELDS)).alias("windows")
    )
    return words.join(windows_by_id.hint("merge"), "id").select(
        "id", "key.digest", "words", "windows"
    )


def _extract_excerpts(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts for all ``windows``, or only for query windows if ``cuts`` is present."""
    # Extend the excerpt beyond the window by the most words that trimming can remove from a run.
    radius = search.width + search.most_missing
    positions = np.arange(2 * radius + search.shingle_words)
    for batch in batches:
        words, sizes = flattened(batch["words"])
        ids, digests = (batch[name].to_numpy() for name in ("id", "digest"))
        offsets = sizes_to_offsets(sizes)
        is_unmatched = np.ones(len(words), bool)
        windows = _flatten_struct_fields(batch["windows"], *_WINDOW_FIELDS)
        windows = windows[:, windows[-1] + search.min_words <= sizes[windows[0]]]
        if "cuts" in batch.column_names:
            rows, starts, ends = _flatten_struct_fields(batch["cuts"], "start", "end")
            coverage_deltas = np.bincount(
                offsets[rows] + starts, minlength=len(words) + 1
            )
            coverage_deltas -= np.bincount(
                offsets[rows] + ends, minlength=len(words) + 1
            )
            is_unmatched = np.cumsum(coverage_deltas) == 0
            windows = windows[
                :, _select_query_windows(windows, offsets, is_unmatched, search)
            ]
        for chunk in chunk_by_size(
            np.full(windows.shape[1], len(positions)), _WORDS_PER_BATCH
        ):
            rows, signature, _, center, first, last = windows[:, chunk]
            start = center - radius
            valid_range = np.maximum(-start, 0), np.minimum(
                sizes[rows] - start, len(positions)
            )
            in_text = between(*valid_range, len(positions))
            word_indices = ((offsets[rows] + start)[:, None] + positions) * in_text
            in_window = between(
                first - start, last - start + search.min_words, len(positions)
            )
            matrices = words.take(word_indices) * in_text, np.packbits(
                is_unmatched.take(word_indices) & in_window, axis=1
            )
            yield pa.record_batch(
                [
                    signature,
                    ids[rows],
                    digests[rows],
                    start,
                    *valid_range,
                    *map(_matrix_to_binary, matrices),
                ],
                [
                    "signature",
                    "id",
                    "digest",
                    "start",
                    "begin",
                    "end",
                    "words",
                    "uncut",
                ],
            )


def _select_query_windows(
    windows: np.ndarray,
    offsets: np.ndarray,
    is_unmatched: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return the indices of the windows to query.

    A window is selected if it has a center and, for some subsequence with unmatched words, is not
    in one of the largest buckets. Ties in bucket size are broken by signature, so the same hash
    functions are skipped at every start position.
    """
    rows, signatures, bucket_sizes, centers, firsts, lasts = windows
    firsts = offsets[rows] + firsts
    lasts = offsets[rows] + lasts
    unmatched_before = sizes_to_offsets(is_unmatched)
    unresolved = np.flatnonzero(
        unmatched_before[firsts] < unmatched_before[lasts + search.min_words]
    )
    by_bucket_size = unresolved[
        np.lexsort((signatures[unresolved], -bucket_sizes[unresolved]))
    ]
    sizes = (lasts - firsts + 1)[by_bucket_size]
    window_ids = np.repeat(by_bucket_size, sizes)
    starts = concat_ranges(firsts[by_bucket_size], sizes)
    order = np.argsort(starts, kind="stable")
    window_ids = window_ids[order]
    starts = starts[order]
    is_skipped = (
        np.arange(len(starts)) - np.searchsorted(starts, starts)
        < search.min_collisions - 1
    )
    is_query = (
        ~is_skipped
        & (unmatched_before[starts] < unmatched_before[starts + search.min_words])
        & (centers[window_ids] >= 0)
    )
    return np.unique(window_ids[is_query])


def _partition_into_tiles(excerpts: DataFrame, stage: StagingArea) -> DataFrame:
    """Repartition by tile so each query-candidate pair with the same signature shares one tile.

    A tile holds at most half of a task's share of the excerpts, which keeps the tasks balanced.
    """
    spark = excerpts.sparkSession
    count_exprs = F.expr("count(digest) AS askers"), F.expr(
        "count_if(digest IS NULL) AS holders"
    )
    signature_stats = stage(excerpts.groupBy("signature").agg(*count_exprs))
    num_excerpts = signature_stats.selectExpr("sum(askers + holders)").first()[0] or 0
    rows_per_task = num_excerpts // compute_shard_count(
        spark, num_excerpts, _EXCERPTS_PER_SHARD
    )
    tile_size = min(max(rows_per_task // 4, _MIN_TILE_SIZE), _TILE_SIDE)
    signature_stats = signature_stats.withColumns(
        {
            "height": F.ceil(F.col("askers") / tile_size),
            "breadth": F.ceil(F.col("holders") / tile_size),
        }
    )
    num_replicated, num_skewed = signature_stats.selectExpr(
        "sum(askers * breadth + holders * height)", "count_if(height * breadth > 1)"
    ).first()
    skewed_signatures = signature_stats.filter("height * breadth > 1").select(
        "signature", "height", "breadth"
    )
    tile_expr = """if(digest IS NULL, other * breadth + pmod(xxhash64(words), breadth),
        pmod(xxhash64(id, start), height) * breadth + other)"""
    return (
        excerpts.join(
            broadcast_if_few(skewed_signatures, num_skewed), "signature", "left"
        )
        .fillna(1, ["height", "breadth"])
        .selectExpr(
            "*",
            "explode(sequence(0, if(digest IS NULL, height, breadth) - 1)) AS other",
        )
        .select(*excerpts.columns, F.expr(tile_expr).alias("tile"))
        .repartition(
            compute_shard_count(spark, num_replicated or 0, _EXCERPTS_PER_SHARD),
            "signature",
            "tile",
        )
    )


def _compare_excerpts(
    excerpts: pa.Table, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Find matching passages in complete tiles. Most tiles are tiny, so they are batched."""
    # Candidates have a null digest, so they sort after the queries with the same ID.
    sort_keys = [
        (name, "ascending") for name in ("signature", "tile", "id", "digest", "words")
    ]
    excerpts = excerpts.sort_by(sort_keys)
    signatures, tiles, ids, digests, starts, begins, ends = (
        excerpts[name].fill_null(0).to_numpy()
        for name in ("signature", "tile", "id", "digest", "start", "begin", "end")
    )
    words = _binary_to_matrix(excerpts["words"], np.int32)
    is_query = excerpts["uncut"].is_valid().to_numpy()
    width = words.shape[1]
    tiles = np.cumsum(changes(signatures, tiles)) - 1
    all_excerpts = Excerpts(words, between(begins, ends, width), tiles)
    tile_sizes = np.bincount(tiles)
    passages = [np.empty((len(_PASSAGE_FIELDS), 0), np.int64)]
    offsets = sizes_to_offsets(tile_sizes)
    for chunk in chunk_by_size(tile_sizes * width, _WORDS_PER_BATCH):
        rows = np.arange(offsets[chunk.start], offsets[chunk.stop])
        queries = rows[is_query[rows]]
        candidates = rows[~is_query[rows]]
        if len(queries) and len(candidates):
            unmatched = np.unpackbits(
                _binary_to_matrix(excerpts["uncut"].take(queries), np.uint8), 1, width
            )
            match_args = (
                all_excerpts.take(queries),
                all_excerpts.take(candidates),
                np.searchsorted(candidates, queries),
            )
            for query, candidate, begin, end in find_matches(
                *match_args, unmatched.view(bool), search
            ):
                query_rows = queries[query]
                source_ids = ids[candidates[candidate]]
                passages.append(
                    [
                        ids[query_rows],
                        digests[query_rows],
                        *(starts[query_rows] + [begin, end]),
                        source_ids,
                    ]
                )
    return pa.record_batch(dict(zip(_PASSAGE_FIELDS, np.concatenate(passages, axis=1))))


def _flatten_struct_fields(lists: pa.Array, *field_names: str) -> np.ndarray:
    """Flatten a list-of-structs column into a matrix of parent row indices, then the given fields."""
    structs = pc.list_flatten(lists)
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(lists)), sizes)
    return np.stack([rows, *(structs.field(name).to_numpy() for name in field_names)])


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix[0].nbytes)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _binary_to_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)
