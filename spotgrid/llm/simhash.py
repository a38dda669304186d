"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints follow Charikar (2002). The search follows Zhang et al., "HmSearch" (2013): when split
into ``max_distance // 2 + 1`` segments, two fingerprints within that Hamming distance have a segment
that differs in at most one bit. Such segments are equal or share a variant with that bit wildcarded.

Exact duplicates add no search cost because only distinct fingerprints are searched. Variants are
generated from distinct segments, so each is shared by at most two. To handle skew, fingerprints that
share a hot segment are split into blocks whose comparisons are distributed across executors.

The search always uses sort-merge joins. Spark would otherwise estimate each side's size from its
compressed source files, without accounting for each segment exploding into one variant per bit.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.llm.arrays import (
    flattened,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    iter_utf8_bytes,
)
from spotgrid.llm.frames import (
    select_id_and_text,
    row_key,
    scratch_tables,
    staged,
    unique_column_name,
)
from spotgrid.llm.linking import NO_LINKS, build_spanning_stars, with_component_id
from spotgrid.operators.tuning import join_skewed

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_PAIRS_PER_BATCH = 1 << 18
_LARGE_BLOCK_MIN_PAIRS = 1 << 10

_StageFn = Callable[[DataFrame], DataFrame]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle, including duplicates,
    is hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A text
    shorter than ``shingle_words`` is a single shingle. Null text and text without words return zero.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text_bytes, shingle_words)
                for text_bytes in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash_udf(text)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``(id, fingerprint, component_id)`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the document's connected component, including its own. Null and empty
    texts are clustered like any other, and duplicate input rows produce duplicate output rows. Rows
    with a null id are clustered but never supply the ``component_id``, so it is null for a cluster
    that contains only such rows.
    """
    clusters = _cluster_texts(
        select_id_and_text(docs, id_column, text_column), shingle_words, max_distance
    )
    return clusters.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster, with all of its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content. The
    staged fingerprints and their index are released as soon as the rows to keep are determined.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "place")
    with scratch_tables(docs.sparkSession) as stage:
        clusters = _cluster_texts(texts, shingle_words, max_distance, stage)
        min_id_rows = clusters.filter("key.id <=> component_id")
        canonical_keys = staged(
            min_id_rows.groupBy("component")
            .agg(F.min("key").alias(key_column))
            .select(key_column)
        )
    tiebreaker = F.to_json(F.struct("*").dropFields(text_column))
    # The inner join reuses the window's shuffle. A semi join would be pushed below the window and
    # add a second shuffle.
    return (
        docs.withColumns(
            {key_column: row_key(docs, id_column, text_column), rank_column: tiebreaker}
        )
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(rank_column)),
        )
        .filter(F.col(rank_column) == 1)
        .join(canonical_keys.hint("merge"), key_column)
        .drop(key_column, rank_column)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    block_size: int = 4096,
    stage: _StageFn = staged,
) -> DataFrame:
    """Return ``(node, root)`` edges connecting fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs.

    ``fingerprints`` must have distinct longs in the ``node`` column. A task compares two blocks of
    about ``block_size`` fingerprints at a time. ``stage`` materializes the index that the edges are
    computed from.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    bounds = (
        np.linspace(0, _FINGERPRINT_BITS, max_distance // 2 + 2).astype(int).tolist()
    )
    node_segments = fingerprints.select(
        "node", F.explode(_split_fingerprint(bounds)).alias("segment")
    )
    num_blocks = F.ceil(F.count("*") / block_size).cast("int")
    segments = stage(node_segments.groupBy("segment").agg(num_blocks.alias("blocks")))
    # Group by a single struct to force a shuffle, so a segment's blocks do not all stay in the
    # join's partition.
    blocks = stage(
        node_segments.join(segments.hint("merge"), "segment")
        .groupBy(F.expr("struct(segment, pmod(hash(node), blocks) AS block) AS name"))
        .agg(F.collect_list("node").alias("nodes"))
    )
    block_pairs = (
        _candidate_block_pairs(segments)
        .join(blocks.toDF("left", "left_nodes").hint("merge"), "left")
        .filter("left != right OR size(left_nodes) > 1")
        .join(blocks.toDF("right", "right_nodes").hint("merge"), "right")
        .select("left_nodes", "right_nodes")
    )
    return block_pairs.mapInArrow(
        partial(_verify_links, max_distance), "node long, root long"
    )


def _cluster_texts(
    texts: DataFrame, shingle_words: int, max_distance: int, stage: _StageFn = staged
) -> DataFrame:
    fingerprints = stage(
        texts.select(
            row_key(texts).alias("key"),
            simhash(texts.text, shingle_words).alias("node"),
        )
    )
    nodes = stage(fingerprints.groupBy("node").agg(F.min("key.id").alias("first_id")))
    links = link_similar_fingerprints(nodes, max_distance, stage=stage)
    components = with_component_id(nodes.hint("merge"), links)
    clustered = join_skewed(fingerprints.hint("merge"), components, "node")
    return clustered.withColumnRenamed("node", "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _split_fingerprint(bounds: list[int]) -> Column:
    """Split a fingerprint into an array of segment structs, each with its index, width and bits."""
    segments = []
    for index, (low, high) in enumerate(pairwise(bounds)):
        bits = F.shiftrightunsigned(
            F.shiftleft("node", _FINGERPRINT_BITS - high),
            _FINGERPRINT_BITS - high + low,
        )
        width = F.lit(high - low).alias("width")
        segments.append(
            F.struct(F.lit(index).alias("place"), width, bits.alias("bits"))
        )
    return F.array(*segments)


def _candidate_block_pairs(segments: DataFrame) -> DataFrame:
    """Return each ``(left, right)`` block pair once if its segments differ in at most one bit."""
    variants = segments.select(
        "*", F.expr("explode(sequence(0, segment.width - 1)) AS wildcard")
    )
    variants = variants.selectExpr(
        "segment.place",
        "wildcard",
        "segment.bits & ~shiftleft(1L, wildcard) AS rest",
        "segment",
        "blocks",
    )
    bit_unset = variants.filter("rest = segment.bits")
    bit_set = variants.filter("rest != segment.bits").select(
        "place", "wildcard", "rest", "blocks"
    )
    bit_set = bit_set.withColumnRenamed("blocks", "other_blocks")
    one_bit_matches = bit_unset.join(
        bit_set.hint("merge"), ["place", "wildcard", "rest"]
    ).select(
        "segment",
        "blocks",
        F.col("segment")
        .withField("bits", F.expr("rest | shiftleft(1L, wildcard)"))
        .alias("other"),
        "other_blocks",
    )
    exact_matches = segments.select("segment", "blocks", "segment", "blocks")
    return (
        one_bit_matches.union(exact_matches)
        .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "other_block",
            F.expr(
                "explode(sequence(if(segment = other, block, 0), other_blocks - 1))"
            ),
        )
        .selectExpr(
            "struct(segment, block) AS left",
            "struct(other AS segment, other_block AS block) AS right",
        )
    )


def _verify_links(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = np.prod(
            [pc.list_value_length(side) for side in batch.columns], axis=0
        )
        large = batch.filter(pair_counts >= _LARGE_BLOCK_MIN_PAIRS)
        small = batch.filter(pair_counts < _LARGE_BLOCK_MIN_PAIRS)
        links = NO_LINKS
        for left, right in chain(
            _iter_matrix_comparisons(large), _iter_vector_comparisons(small)
        ):
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            if is_match.any():
                endpoints = [
                    side[is_match] for side in np.broadcast_arrays(left, right)
                ]
                links = build_spanning_stars(links, np.stack(endpoints))
        yield pa.record_batch(list(links), ["node", "root"])


def _iter_matrix_comparisons(
    block_pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield broadcastable arrays for large block pairs: a left chunk and the full right block."""
    for left, right in zip(*block_pairs.columns):
        left_nodes = left.values.to_numpy()
        right_nodes = right.values.to_numpy()
        for chunk in np.array_split(
            left_nodes, len(left_nodes) * len(right_nodes) // _PAIRS_PER_BATCH + 1
        ):
            yield chunk[:, None], right_nodes


def _iter_vector_comparisons(
    block_pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross products of many small block pairs as flat, element-wise aligned arrays."""
    (left, left_sizes), (right, right_sizes) = map(flattened, block_pairs.columns)
    right_starts = np.repeat(sizes_to_offsets(right_sizes)[:-1], left_sizes)
    pair_counts = np.repeat(right_sizes, left_sizes)
    for chunk in chunk_by_size(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(left[chunk], pair_counts[chunk]), right[
            concat_ranges(right_starts[chunk], pair_counts[chunk])
        ]
