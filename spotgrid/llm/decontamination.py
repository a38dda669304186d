"""Find documents that contain a benchmark item, either verbatim or lightly edited.

An item-sized window slides over each text and is fingerprinted with the SimHash of its word
bigrams. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item fingerprint within
a Hamming radius: at least one of the four 16-bit blocks must be within a quarter of that radius.
Candidates are then verified by exact weighted Jaccard similarity on word shingles.

Items of similar length share a window size, so cost grows logarithmically with item length rather
than with the number of distinct lengths. An item slightly longer than its window is indexed at
every offset and always verified in full. An item shorter than a shingle is treated as a single
shingle, whose hash is its fingerprint.

The corpus is never shuffled. The benchmark is broadcast one bounded-size block at a time.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.arrays import (
    flattened,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    split_text_batches,
)
from spotgrid.llm.frames import (
    select_id_and_text,
    row_key,
    staged,
    unique_column_name,
    written,
)
from spotgrid.llm.words import Words, alphanumeric_words, shingles
from spotgrid.operators.tuning import broadcast_if_few, join_skewed
from spotgrid.workspace import output_folder

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOWS_PER_BATCH = 1 << 12
_PAIRS_PER_BATCH = 1 << 20

_LEAK_SCHEMA = (
    "key struct<id: long, digest: long>, item_id long, n_words long, "
    "start long, end long, similarity double"
)


@dataclass(frozen=True)
class LeakSearch:
    """Match threshold and recall settings for the leak search.

    A text span leaks an item of the same length if their weighted Jaccard similarity, on shingles
    of ``shingle_words`` words, is at least ``similarity``. A shingle shared by ``n`` distinct items
    has weight ``1 / (1 + ln n)``, which down-weights a benchmark's template relative to its
    questions. A shingle absent from the item gets the item's maximum shingle weight.

    Every window within ``radius`` bits of an item's fingerprint is verified, which covers all
    verbatim copies. Most windows up to ``slack`` bits beyond the radius are verified too. An item
    is at most ``size_step`` times as long as its window; at 1, each length has its own window size.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 7
    slack: int = 5
    size_step: float = 1.1

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or self.size_step < 1
            or min(self.radius, self.slack) < 0
        ):
            raise ValueError(
                "shingle_words must be at least 2, size_step 1, radius and slack 0"
            )

    def window_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the window size for each item length, in words."""
        size_buckets = [self.shingle_words]
        while size_buckets[-1] < lengths.max(initial=0):
            size_buckets.append(math.floor(size_buckets[-1] * self.size_step) + 1)
        sizes = np.take(
            size_buckets, np.searchsorted(size_buckets, lengths, "right") - 1
        )
        return np.where(lengths < self.shingle_words, lengths, sizes)


class Contamination:
    """Search documents for benchmark leaks once and expose three views of the result.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lower-cased alphanumeric
    runs, so matching ignores punctuation and whitespace. A short item (fewer words than a shingle)
    matches wherever its words appear consecutively, however common they are. Items without words
    match nothing, and duplicate items count once.

    The corpus is scanned once per roughly ``block_words`` benchmark words. Even a very long text is
    processed whole by one task, using about 200 bytes of memory per word.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        search: LeakSearch = LeakSearch(),
        id_column: str = "doc_id",
        text_column: str = "text",
        block_words: int = 500_000,
    ) -> None:
        self._docs, self._id_column = docs, id_column
        self._key = row_key(docs, id_column, text_column)
        self._is_short = F.col("n_words") < search.shingle_words
        self._items = staged(_weight_benchmark_items(benchmark, search))
        texts = select_id_and_text(docs, id_column, text_column)
        self._leaks = _leaks(texts, self._items, search, block_words)

    def by_document(self) -> DataFrame:
        """Return ``(id, leaks)`` for every document, including duplicate rows and null ids.

        ``leaks`` contains ``(item_id, start, end, similarity)`` for each leaked item, sorted by
        item id. ``start`` and ``end`` are the character offsets of the most similar span, with ties
        going to the earliest. The array is empty for a clean, null or empty text.
        """
        leaks = F.sort_array(
            F.collect_set(F.struct("item_id", "start", "end", "similarity"))
        )
        leaks_by_key = self._leaks.groupBy("key").agg(leaks.alias("leaks"))
        return join_skewed(
            self._docs.select(self._key.alias("key")), leaks_by_key, "key", "left"
        ).select(
            F.col("key.id").alias(self._id_column),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )

    def by_item(self) -> DataFrame:
        """Return ``(item_id, n_words, is_short, n_documents)`` for each item with at least one word.

        ``n_documents`` is the number of documents that leak the item; duplicate rows count once.
        """
        items = self._items.select("item_id", F.array_size("words").alias("n_words"))
        return (
            self._leaks.unionByName(items, allowMissingColumns=True)
            .groupBy("item_id", "n_words", self._is_short.alias("is_short"))
            .agg(F.count_distinct("key").alias("n_documents"))
        )

    def clean(self, drop_for_short_items: bool = False) -> DataFrame:
        """Return the uncontaminated documents, unchanged.

        Short items are ignored unless ``drop_for_short_items`` is set, because an answer like "yes"
        appears in most texts.
        """
        relevant_leaks = (
            self._leaks if drop_for_short_items else self._leaks.filter(~self._is_short)
        )
        key_column = unique_column_name(self._docs, "key")
        contaminated_keys = staged(
            relevant_leaks.select(F.col("key").alias(key_column)).distinct()
        )
        contaminated_keys = broadcast_if_few(
            contaminated_keys, contaminated_keys.count()
        )
        return self._docs.join(
            contaminated_keys, self._key == F.col(key_column), "left_anti"
        )


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run :meth:`Contamination.by_document`, passing ``options`` to the constructor."""
    return Contamination(docs, benchmark, **options).by_document()


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    drop_for_short_items: bool = False,
    **options,
) -> DataFrame:
    """Run :meth:`Contamination.clean`, passing ``options`` to the constructor."""
    return Contamination(docs, benchmark, **options).clean(drop_for_short_items)


class SlidingSimHash:
    """Compute the SimHash of every sliding window of 2 to ``max_window_size`` words.

    The features are word bigrams. Unigrams would make all long windows in a language look alike,
    and longer shingles would let a single edit flip too many bits.

    Prefix sums of the bigram hash bits are computed once. Several counters are packed into each
    machine word; overflow between them cancels out when two prefix sums are subtracted.
    """

    def __init__(self, words: np.ndarray, max_window_size: int) -> None:
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.zeros((len(words), 64), self._counter)
        bits[1:] = np.unpackbits(shingles(words, 2).view(np.uint8)).reshape(-1, 64)
        self._sums = bits.view(np.uint64)
        np.cumsum(self._sums, axis=0, out=self._sums)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the bitwise strict majority of the bigram hashes in each ``size``-word window."""
        end_sums = self._sums[size - 1 :]
        start_sums = self._sums[: 1 - size]
        simhashes = np.empty(len(end_sums), np.uint64)
        for offset in range(0, len(end_sums), _WINDOWS_PER_BATCH):
            chunk = slice(offset, offset + _WINDOWS_PER_BATCH)
            bit_counts = (end_sums[chunk] - start_sums[chunk]).view(self._counter)
            simhashes[chunk] = np.packbits(bit_counts > (size - 1) // 2).view(np.uint64)
        return simhashes


class HammingIndex:
    """Index of 64-bit fingerprints that finds all those within ``radius`` bits of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in self._blocks(fingerprints):
            probes = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(probes, minlength=_BLOCK_VALUES)
            entries = np.argsort(probes, kind="stable") // len(flip_masks)
            self._tables.append(
                (counts > 0, sizes_to_offsets(counts).astype(np.int32), entries)
            )

    def near(
        self, queries: np.ndarray, slack: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and the indices of nearby fingerprints. Pairs may be duplicated.

        Candidates up to ``slack`` bits beyond the radius are kept if a block lookup returns them.
        """
        for block, (occupied, offsets, entries) in zip(
            self._blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            starts = offsets[block[hits]]
            counts = offsets[1:][block[hits]] - starts
            for chunk in chunk_by_size(counts, _PAIRS_PER_BATCH):
                query_indices = np.repeat(hits[chunk], counts[chunk])
                candidate_indices = entries[concat_ranges(starts[chunk], counts[chunk])]
                distances = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidate_indices]
                )
                is_match = distances <= self._radius + slack
                yield query_indices[is_match], candidate_indices[is_match]

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


def _leaks(
    texts: DataFrame, items: DataFrame, search: LeakSearch, block_words: int
) -> DataFrame:
    """Find leaks block by block, writing each block's results before broadcasting the next."""
    spark = texts.sparkSession
    total_words = items.agg(F.sum(F.array_size("words"))).first()[0] or 0
    block_count = max(math.ceil(total_words / block_words), 1)
    output_dir = output_folder(spark)
    keyed_df = texts.select(row_key(texts).alias("key"), "text")
    for block_id in range(block_count):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), block_count) == block_id
        )
        broadcast_block = spark.sparkContext.broadcast(block.toArrow())
        try:
            written(
                keyed_df.mapInArrow(
                    partial(_scan_for_leaks, broadcast_block, search), _LEAK_SCHEMA
                ),
                f"{output_dir}/{block_id}",
            )
        finally:
            broadcast_block.destroy()
    return (
        spark.read.schema(_LEAK_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )


def _weight_benchmark_items(benchmark: DataFrame, search: LeakSearch) -> DataFrame:
    """Return ``(item_id, words, weights)``, weighting only shingles shared with other items."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = alphanumeric_words(batch["text"])
            counts = np.maximum(words.sizes - search.shingle_words + 1, 0)
            shingle_hashes = shingles(words.hashes, search.shingle_words)[
                concat_ranges(words.offsets[:-1], counts)
            ]
            columns = {
                "item_id": batch["id"],
                "words": to_list_array(words.hashes.view(np.int64), words.sizes),
                "shingles": to_list_array(shingle_hashes.view(np.int64), counts),
            }
            yield pa.record_batch(columns).filter(words.sizes > 0)

    items = select_id_and_text(benchmark, "item_id", "text").mapInArrow(
        hash_batches, "item_id long, words array<long>, shingles array<long>"
    )
    items = items.withColumn("wording", F.xxhash64("words"))
    item_shingles = items.select(
        "wording", F.explode("shingles").alias("shingle")
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + F.ln(F.count("*")))).alias("weight")
    )
    weight_maps = (
        join_skewed(item_shingles, weights.filter("weight < 1"), "shingle")
        .groupBy("wording")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weights"
            )
        )
    )
    distinct_items = items.select("item_id", "words", "wording").distinct()
    return join_skewed(distinct_items, weight_maps, "wording", "left").drop("wording")


class _BenchmarkIndex:
    """A block of benchmark items with one Hamming index per window size."""

    def __init__(self, items: pa.Table, search: LeakSearch) -> None:
        self._search = search
        self.ids = items["item_id"]
        self._weights = items["weights"]
        self._words, self.lengths = flattened(items["words"])
        self._offsets = sizes_to_offsets(self.lengths)
        self._longest = int(self.lengths.max())
        sizes = search.window_sizes(self.lengths)
        hasher = SlidingSimHash(self._words, self._longest)
        self._indexes = []
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes == size)
            counts = self.lengths[item_indices] - size + 1
            fingerprints = self._fingerprints(self._words, hasher, size)
            index = HammingIndex(
                fingerprints[concat_ranges(self._offsets[item_indices], counts)],
                search.radius,
            )
            self._indexes.append(
                (size, index, np.repeat(item_indices, counts), concat_ranges(0, counts))
            )

    def candidates(self, words: Words) -> np.ndarray:
        """Return sorted, distinct candidate rows of (text index, item index, start word offset)."""
        hasher = SlidingSimHash(words.hashes, self._longest)
        matches = [np.empty((0, 3), np.int64)]
        for size, index, item_indices, window_offsets in self._indexes:
            fingerprints = self._fingerprints(words.hashes, hasher, size)
            for starts, entries in index.near(fingerprints, self._search.slack):
                text_indices = words.text_of(starts)
                rows = np.column_stack(
                    (
                        text_indices,
                        item_indices[entries],
                        starts - window_offsets[entries],
                    )
                )
                matches.append(rows[starts + size <= words.offsets[text_indices + 1]])
        return np.unique(np.concatenate(matches), axis=0)

    def leaks(self, words: Words) -> dict[tuple[int, int], tuple[int, int, float]]:
        """Return the best ``(start, end, similarity)`` for each text and leaked item."""
        best_matches = {}
        for text_index, item_index, start in self.candidates(words).tolist():
            best_similarity = best_matches.get((text_index, item_index), (0, 0, 0.0))[2]
            if best_similarity == 1:
                continue
            end = min(start + self.lengths[item_index], words.offsets[text_index + 1])
            start = max(start, words.offsets[text_index])
            similarity = self._similarity(item_index, words.hashes[start:end])
            if similarity > best_similarity and similarity >= self._search.similarity:
                best_matches[text_index, item_index] = (
                    words.starts[start],
                    words.ends[end - 1],
                    similarity,
                )
        return best_matches

    def _fingerprints(
        self, words: np.ndarray, hasher: SlidingSimHash, size: int
    ) -> np.ndarray:
        is_short = size < self._search.shingle_words
        return shingles(words, size) if is_short else hasher.fingerprints(size)

    def _similarity(self, item_index: int, span: np.ndarray) -> float:
        size = min(self._search.shingle_words, self.lengths[item_index])
        item_counts, span_counts = (
            Counter(shingles(words, size).view(np.int64).tolist())
            for words in (
                self._words[self._offsets[item_index] : self._offsets[item_index + 1]],
                span,
            )
        )
        weights = dict.fromkeys(item_counts, 1.0) | dict(
            self._weights[item_index].as_py() or ()
        )
        max_weight = max(weights.values())

        def sum_weights(counts: Counter) -> float:
            return math.fsum(
                weights.get(shingle, max_weight) * n for shingle, n in counts.items()
            )

        return sum_weights(item_counts & span_counts) / sum_weights(
            item_counts | span_counts
        )


def _scan_for_leaks(
    block: Broadcast, search: LeakSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not len(block.value):
        return
    index = _BenchmarkIndex(block.value, search)
    for batch in split_text_batches(batches):
        if leaks := index.leaks(alphanumeric_words(batch["text"])):
            text_indices, item_indices = map(list, zip(*leaks))
            key_columns = (
                batch["key"].take(text_indices),
                index.ids.take(item_indices).combine_chunks(),
            )
            columns = [
                *key_columns,
                index.lengths[item_indices],
                *map(pa.array, zip(*leaks.values())),
            ]
            names = ["key", "item_id", "n_words", "start", "end", "similarity"]
            yield pa.record_batch(columns, names)
