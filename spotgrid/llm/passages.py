"""Remove passages that are exact or near duplicates of text in an earlier document.

1. For each of several hash functions, split the word shingles of every text into
   :mod:`compact windows <spotgrid.llm.compact_windows>`, using the min-hash as the signature.
2. Pair each window with the first window in the corpus that has the same signature. A passage
   shared by a million documents therefore yields a million collisions rather than all pairs.
3. Run an interval join over each document's collisions to find the subsequences that collide under
   enough hash functions, and align them with their sources.
4. Verify these candidates using the exact Jaccard similarity of their shingles.
5. Match by exact content the unverified subsequences that collided under every hash function. A
   passage may align with no source if it is a short repeating phrase or if its parts first appeared
   in different documents. This step guarantees that no exact duplicate is missed.
6. Verify the windows that have enough collisions and still contain unremoved words against all
   :mod:`other earlier documents <spotgrid.llm.variants>` that share their signatures.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.arrays import (
    changes,
    flattened,
    to_list_array,
    splitmix64,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    chunk_texts,
    split_text_batches,
    iter_utf8_bytes,
)
from spotgrid.llm.compact_windows import find_compact_windows, sliding_jaccard
from spotgrid.llm.excerpts import trim_runs
from spotgrid.llm.frames import (
    StagingArea,
    select_id_and_text,
    row_key,
    scratch_tables,
    compute_shard_count,
    staged,
    total_text_bytes,
    unique_column_name,
)
from spotgrid.llm.shards import (
    coalesce_batches,
    pack_by_shard,
    packed_schema,
    unpack_records,
)
from spotgrid.llm.variants import (
    build_query_excerpts,
    build_candidate_excerpts,
    find_variant_passages,
)
from spotgrid.llm.words import BYTES_PER_WORD, shingles, spaced_words
from spotgrid.operators.tuning import broadcast_if_few, join_skewed

_WINDOWS_PER_SHARD = 250_000
_WORDS_PER_BATCH = 1 << 15

# A window represents the minimum-length subsequences that start between `first` and `last`.
_WINDOW_SCHEMA = "signature long, id long, centre int, first int, last int"
_NO_CENTRE = -1
# A signature stores the hash in this many low bits and the hash function index above them.
_HASH_BITS = 56
_CANDIDATE_SCHEMA = (
    "id long, start long, source long, source_start long, unanimous array<boolean>, "
    "contested array<struct<signature: long, crowd: int, centre: int, first: int, last: int>>"
)
_OUTCOME_SCHEMA = "key struct<id: long, digest: long>, start long, end long, source long, wording long"
_REMOVAL_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "source_id": pa.int64()}
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching thresholds and recall settings for duplicate passage detection.

    A span of ``min_words`` words is a duplicate if its Jaccard similarity with an equally long span
    in another document is at least ``similarity``, using shingles of ``shingle_words`` words. A span
    is verified if it collides under at least ``min_collisions`` of ``hashes`` hash functions. With
    the defaults, this happens 98% of the time at the threshold and always for exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if not 1 <= self.min_collisions <= self.hashes <= 128:
            raise ValueError(
                "min_collisions must be from 1 to hashes, and hashes at most 128"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """The number of shingles in ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def most_missing(self) -> int:
        """The maximum number of a subsequence's distinct shingles that a match can be missing."""
        return math.floor((1 - self.similarity) * self.width + 1e-9)


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed",
) -> DataFrame:
    """Return every row of ``docs``, removing passages that appear in a document with a smaller id.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A removed span runs from the first to
    the last word that the passage shares with its source and includes trailing whitespace.
    ``removed_column`` lists the spans as ``(start, end, source_id)``, using character offsets into
    the original text, and replaces any column of that name. A fully duplicated text becomes empty.

    Null, empty and short texts are unchanged, as are repeats within a document. Rows with the same
    id count as one document for this purpose, so duplicate rows produce the same result. Rows with
    a null id are neither modified nor used as sources. Each text is processed by a single task,
    however long it is, which needs a few hundred bytes of memory per word.

    Exact duplicates are always found. Near duplicates can be missed (see :class:`PassageSearchConfig`
    for the recall), and usually are if each shingle occurs twice within ``min_words`` words.
    """
    matches = find_repeated_passages(
        select_id_and_text(docs, id_column, text_column), search
    )
    key_col = unique_column_name(docs, "key")
    passages_col = unique_column_name(docs, "passages")
    by_document = matches.groupBy("key").agg(
        F.collect_list(F.struct("start", "end", "source"))
    )
    by_document = broadcast_if_few(
        by_document.toDF(key_col, passages_col), matches.count()
    )
    joined = docs.join(
        by_document, row_key(docs, id_column, text_column) == F.col(key_col), "left"
    )
    text = F.col(text_column).cast("string")
    cleaned = _cut_passages(
        F.when(F.col(passages_col).isNotNull(), text), F.sort_array(passages_col)
    )
    # Wrap the UDF in a generator so that a filter on its result does not evaluate it twice.
    joined = joined.withColumn(passages_col, F.explode(F.array(cleaned)))
    cleaned = F.col(passages_col)
    output_columns = {
        text_column: F.coalesce(cleaned["text"], text),
        removed_column: cleaned["removed"],
    }
    return joined.withColumns(output_columns).drop(key_col, passages_col)


def find_repeated_passages(
    texts: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``(key, start, end, source)`` rows where words ``start:end`` duplicate text in ``source``.

    ``texts`` needs ``id`` and ``text`` columns, and ``key`` is a row's
    :func:`~spotgrid.llm.frames.row_key`. Passages within a text may overlap.
    """

    def join_intervals(collisions: pa.Table) -> pa.Table:
        return _build_candidates(collisions, search)

    texts = texts.dropna()
    estimated_windows = (
        2
        * search.hashes
        * total_text_bytes(texts)
        / BYTES_PER_WORD
        / (search.width + 1)
    )
    num_shards = compute_shard_count(
        texts.sparkSession, estimated_windows, _WINDOWS_PER_SHARD
    )
    with scratch_tables(texts.sparkSession) as stage:
        shared_windows = stage(_find_shared_windows(texts, search, num_shards))
        by_document = _find_collisions(shared_windows).groupBy(
            F.pmod(F.xxhash64("id"), num_shards)
        )
        candidates = stage(by_document.applyInArrow(join_intervals, _CANDIDATE_SCHEMA))
        words = stage(_tokenize_candidate_texts(candidates, texts, stage))
        aligned = _join_candidate_words(candidates, words, search)
        outcomes = stage(
            aligned.mapInArrow(partial(_verify_batches, search), _OUTCOME_SCHEMA)
        )
        verified = outcomes.filter("wording IS NULL").drop("wording")
        matches = stage(
            verified.union(
                _find_exact_repeats(outcomes.filter("wording IS NOT NULL"), search)
            )
        )
        ambiguous_windows = candidates.select("id", F.inline("contested"))
        query_excerpts = stage(
            build_query_excerpts(ambiguous_windows, words, matches, search)
        )
        stage.release(candidates, outcomes)
        centred_windows = shared_windows.filter(F.col("centre") != _NO_CENTRE)
        candidate_excerpts = stage(
            build_candidate_excerpts(centred_windows, words, query_excerpts, search)
        )
        stage.release(shared_windows, words)
        return staged(
            matches.union(
                find_variant_passages(query_excerpts, candidate_excerpts, search, stage)
            )
        )


def _find_shared_windows(
    texts: DataFrame, search: PassageSearchConfig, num_shards: int
) -> DataFrame:
    """Return the compact windows that share a signature with another. Most signatures are unique."""

    def shard_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in split_text_batches(batches)
            for part in _generate_windows(batch, search)
        )
        for windows in coalesce_batches(parts, _WINDOWS_PER_SHARD):
            signatures = windows["signature"].to_numpy()
            _, first_rows, counts = np.unique(
                signatures, return_index=True, return_counts=True
            )
            # Route one window per signature to that signature's shard. The rest are already known
            # to be shared, so salt them across shards to avoid skew from frequent signatures.
            shard_ids = (
                splitmix64(
                    splitmix64(windows["id"].to_numpy()).view(np.int64) + signatures
                )
                % num_shards
            )
            shard_ids[first_rows] = signatures[first_rows] % num_shards
            is_shared = np.ones(len(windows), bool)
            is_shared[first_rows] = (counts > 1) | (
                windows["centre"].to_numpy()[first_rows] == _NO_CENTRE
            )
            yield pack_by_shard(
                windows.append_column("shared", pa.array(is_shared)), shard_ids
            )

    def filter_shared(rows: pa.Table) -> pa.Table:
        windows = unpack_records(rows)
        _, inverse, counts = np.unique(
            windows["signature"], return_inverse=True, return_counts=True
        )
        return windows.filter(pc.or_(windows["shared"], counts[inverse] > 1)).drop(
            "shared"
        )

    # A window's shard depends on the rest of its batch, so task retries need a deterministic order.
    sorted_texts = texts.sortWithinPartitions("id", "text")
    sharded = sorted_texts.mapInArrow(
        shard_windows, packed_schema(f"{_WINDOW_SCHEMA}, shared boolean")
    )
    return sharded.groupBy("shard").applyInArrow(filter_shared, _WINDOW_SCHEMA)


def _generate_windows(
    texts: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the compact windows of a batch of texts, one hash function at a time.

    A subsequence that contains its min-hash shingle twice cannot be aligned, and repetitive text
    has one at every word. Each run of such subsequences becomes a single window with no centre.
    """
    words = spaced_words(texts["text"])
    tokens = shingles(words.hashes, search.shingle_words)
    starts = words.offsets[:-1]
    ends = words.offsets[1:] - search.shingle_words + 1

    def to_window_batch(signature, centre, first, last) -> pa.RecordBatch:
        text_indices = words.text_of(first)
        positions = np.maximum(
            np.stack((centre, first, last)) - starts[text_indices], _NO_CENTRE
        )
        columns = [
            signature,
            texts["id"].take(text_indices),
            *positions.astype(np.int32),
        ]
        return pa.record_batch(columns, ["signature", "id", "centre", "first", "last"])

    for hash_index, multiplier in enumerate(splitmix64(np.arange(search.hashes)) | 1):
        hashes = (tokens * multiplier).view(np.int64)
        ranks = (hashes >> 32).astype(np.int32)
        left, centre, right, next_occurrence = find_compact_windows(
            ranks, starts, ends, search.width
        )
        first = np.maximum(left, centre - search.width + 1)
        last, last_unique = (
            np.minimum(centre, end - search.width) for end in (right, next_occurrence)
        )
        signatures = hash_index << _HASH_BITS | hashes[centre] & (1 << _HASH_BITS) - 1
        yield to_window_batch(signatures, centre, first, last_unique).filter(
            first <= last_unique
        )

        first = np.maximum(first, last_unique + 1)
        first, last = np.sort(first[first <= last]), np.sort(last[first <= last])
        is_run_start = first != np.roll(last, 1) + 1
        first, last = first[is_run_start], last[np.roll(is_run_start, -1)]
        yield to_window_batch(
            hashes[first], np.full(len(first), _NO_CENTRE), first, last
        )


def _find_collisions(windows: DataFrame) -> DataFrame:
    """Pair each window with its signature's first occurrence, given as a ``source`` id and ``shift``.

    ``signature`` is null unless an earlier text other than the source may also contain it.
    ``crowd`` is the log2 of the signature's frequency. A window with no centre collides with
    itself and gets a higher ``crowd`` than any centred window.
    """
    has_centre = F.col("centre") != _NO_CENTRE
    centred_windows = windows.filter(has_centre)
    window_columns = ("id", "centre", "first", "last")
    first_occurrences = centred_windows.groupBy("signature").agg(
        F.min(F.struct("id", "centre")).alias("origin"), F.count("*").alias("holders")
    )
    ambiguity_exprs = (
        "if(holders > 2 AND origin.id < id, signature, NULL) AS signature",
        "int(log2(holders)) AS crowd",
    )
    return (
        join_skewed(centred_windows, first_occurrences, "signature")
        .filter("struct(id, centre) != origin")
        .selectExpr(
            *window_columns,
            "origin.id AS source",
            "origin.centre - centre AS shift",
            *ambiguity_exprs,
        )
        .union(
            windows.filter(~has_centre).selectExpr(
                *window_columns, "id", "0", "signature", "64"
            )
        )
    )


def _build_candidates(collisions: pa.Table, search: PassageSearchConfig) -> pa.Table:
    """Merge collisions into candidates, each a run of start positions aligned with one source.

    ``unanimous`` has one flag per start position, set if every hash function collides there.
    Windows from the same function never share a start, so overlaps can be counted without tracking
    the function. Documents are offset into disjoint, widely spaced ranges of a single axis.

    ``contested`` lists the windows in the run that may have other sources.
    """
    alignment_keys = ("id", "source", "shift")
    collisions = collisions.sort_by(
        [(name, "ascending") for name in (*alignment_keys, "first")]
    )
    ids, sources, shifts = (collisions[name].to_numpy() for name in alignment_keys)
    doc_offsets = np.cumsum(changes(ids)) << 32
    firsts, lasts = (
        doc_offsets + collisions[name].to_numpy() for name in ("first", "last")
    )
    sorted_firsts = np.sort(firsts)
    sorted_lasts = np.sort(lasts)

    def count_overlaps(points: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_firsts, points, "right") - np.searchsorted(
            sorted_lasts, points
        )

    hits = sorted_firsts[count_overlaps(sorted_firsts) >= search.min_collisions]
    contains_hit = np.searchsorted(hits, lasts, "right") > np.searchsorted(hits, firsts)
    hit_rows = np.flatnonzero(contains_hit)
    has_gap = firsts[hit_rows] - np.roll(lasts[hit_rows], 1) > search.width
    run_offsets = np.flatnonzero(
        changes(ids[hit_rows], sources[hit_rows], shifts[hit_rows]) | has_gap
    )
    run_rows = hit_rows[run_offsets]
    sizes = np.maximum.reduceat(lasts[hit_rows], run_offsets) - firsts[run_rows] + 1
    starts = firsts[run_rows] - doc_offsets[run_rows]
    all_collide = [
        to_list_array(
            count_overlaps(concat_ranges(firsts[run_rows[chunk]], sizes[chunk]))
            >= search.hashes,
            sizes[chunk],
        )
        for chunk in chunk_by_size(sizes, _WORDS_PER_BATCH)
    ]
    is_ambiguous = collisions["signature"].is_valid().to_numpy()[hit_rows]
    ambiguous = collisions.select(["signature", "crowd", "centre", "first", "last"])
    ambiguous = ambiguous.take(hit_rows[is_ambiguous])
    fields = [column.combine_chunks() for column in ambiguous.columns]
    ambiguous = pa.StructArray.from_arrays(fields, ambiguous.column_names)
    return pa.table(
        {
            "id": ids[run_rows],
            "start": starts,
            "source": sources[run_rows],
            "source_start": starts + shifts[run_rows],
            "unanimous": pa.chunked_array(all_collide, pa.list_(pa.bool_())),
            "contested": to_list_array(
                ambiguous, np.add.reduceat(is_ambiguous, run_offsets, dtype=np.int64)
            ),
        }
    )


def _tokenize_candidate_texts(
    candidates: DataFrame, texts: DataFrame, stage: StagingArea
) -> DataFrame:
    """Return ``(id, key, words)`` for the texts on either side of a candidate pair."""

    @F.arrow_udf("array<int>")
    def hash_words(texts: pa.Array) -> pa.Array:
        tokenized = (spaced_words(texts[chunk]) for chunk in chunk_texts(texts))
        return pa.concat_arrays(
            [
                to_list_array(words.hashes.astype(np.int32), words.sizes)
                for words in tokenized
            ]
        )

    ids = stage(candidates.selectExpr("explode(array(id, source)) AS id").distinct())
    candidate_texts = texts.join(broadcast_if_few(ids, ids.count()), "id", "left_semi")
    return candidate_texts.select(
        "id", row_key(candidate_texts), hash_words("text")
    ).toDF("id", "key", "words")


def _join_candidate_words(
    candidates: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Join each candidate to its words (``own``) and the aligned source words (``theirs``).

    The source may end before the candidate does, or begin ``lead`` words after it.
    """
    return (
        candidates.withColumn(
            "length", F.array_size("unanimous") + search.min_words - 1
        )
        .withColumn("lead", F.expr("greatest(-source_start, 0)"))
        .join(words.selectExpr("id AS source", "words"), "source")
        .withColumn(
            "theirs", F.expr("slice(words, source_start + lead + 1, length - lead)")
        )
        .drop("words")
        .join(words, "id")
        .withColumn("own", F.expr("slice(words, start + 1, length)"))
        .filter("start + length <= size(words)")
        .select("key", "start", "source", "unanimous", "own", "lead", "theirs")
    )


def _verify_batches(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.list_value_length(batch["own"]).to_numpy(), _WORDS_PER_BATCH
        ):
            yield from _verify_candidates(batch[chunk], search)


def _verify_candidates(
    candidates: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the verified passages, then the unmatched subsequences with a content hash in ``wording``."""
    doc_words, sizes = flattened(candidates["own"])
    source_words, source_sizes = flattened(candidates["theirs"])
    offsets = sizes_to_offsets(sizes)[:-1]
    aligned_words = ~doc_words
    aligned_words[
        concat_ranges(offsets + candidates["lead"].to_numpy(), source_sizes)
    ] = source_words
    doc_shingles, source_shingles = (
        shingles(words, search.shingle_words) for words in (doc_words, aligned_words)
    )
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    all_collide, counts = flattened(candidates["unanimous"])
    starts = concat_ranges(offsets, counts)
    is_cross_document = (
        candidates["source"].to_numpy() != candidates["key"].field("id").to_numpy()
    )
    is_similar = (
        sliding_jaccard(doc_shingles, source_shingles, search.width)[starts]
        >= search.similarity
    )
    is_verified = is_similar & is_cross_document[row_indices[starts]]

    def to_outcome_batch(
        begins: np.ndarray, ends: np.ndarray, content_hashes: pa.Array
    ) -> pa.RecordBatch:
        rows = candidates.select(["key", "start", "source"]).take(row_indices[begins])
        shifts = rows["start"].to_numpy() - offsets[row_indices[begins]]
        columns = [
            rows["key"],
            begins + shifts,
            ends + shifts,
            rows["source"],
            content_hashes,
        ]
        return pa.record_batch(columns, ["key", "start", "end", "source", "wording"])

    begins, ends = trim_runs(
        doc_shingles, source_shingles, starts[is_verified], row_indices, search
    )
    yield to_outcome_batch(begins, ends, pa.nulls(len(begins), pa.int64()))

    is_equal = doc_shingles == source_shingles
    fully_removed = is_verified & is_equal[starts] & is_equal[starts + search.width - 1]
    begins, ends, hashes = _hash_subsequences(
        starts[all_collide & ~fully_removed], row_indices, doc_shingles, search
    )
    yield to_outcome_batch(begins, ends, pa.array(hashes))


def _hash_subsequences(
    starts: np.ndarray,
    row_indices: np.ndarray,
    doc_shingles: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word ranges and content hashes of subsequences, merging identical ones that overlap."""
    shingle_offsets = np.append(
        np.arange(0, search.width - 1, search.shingle_words), search.width - 1
    )
    hashes = (
        doc_shingles[starts[:, None] + shingle_offsets]
        @ (splitmix64(shingle_offsets) | 1)
    ).view(np.int64)
    order = np.argsort(hashes, kind="stable")
    starts, hashes = starts[order], hashes[order]
    is_run_start = changes(hashes, row_indices[starts]) | (
        starts - np.roll(starts, 1) > search.min_words
    )
    return (
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + search.min_words,
        hashes[is_run_start],
    )


def _find_exact_repeats(unmatched: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return spans whose content hash occurs in an earlier text, merging those with nearby starts."""
    id_ranges = unmatched.groupBy("wording").agg(
        F.min("key.id").alias("earliest"), F.max("key.id").alias("latest")
    )
    return (
        join_skewed(unmatched, id_ranges.filter("earliest < latest"), "wording")
        .filter("earliest < key.id")
        .groupBy("key", F.floor(F.col("start") / search.min_words).alias("vicinity"))
        .agg(F.min("start"), F.max("end"), F.min("earliest"))
        .drop("vicinity")
    )


def _cut_passages(text: Column, passages: Column) -> Column:
    """Return a struct of the remaining ``text`` and ``removed`` spans. ``passages`` must be sorted."""

    @F.arrow_udf(
        "text string, removed array<struct<start: long, end: long, source_id: long>>"
    )
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_texts(texts):
            words = spaced_words(texts[chunk])
            starts_by_text = np.split(words.starts, words.offsets[1:-1])
            for raw_text, starts, spans in zip(
                iter_utf8_bytes(texts[chunk]),
                starts_by_text,
                span_lists[chunk].to_pylist(),
            ):
                results.append(
                    _cut_passages_from_text(raw_text, starts, spans)
                    if spans
                    else (None, [])
                )
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "removed": pa.list_(_REMOVAL_TYPE)}),
        )

    return remove_spans(text, passages)


def _cut_passages_from_text(
    text: bytes, word_starts: np.ndarray, passages: list[dict]
) -> tuple[str, list[tuple]]:
    """Return the remaining text and removed character spans, merging adjacent or overlapping passages."""
    word_boundaries, boundaries, sources = np.append(word_starts, len(text)), [0], []
    for passage in passages:
        start, end = word_boundaries[passage["start"]], word_boundaries[passage["end"]]
        if sources and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
            sources.append(passage["source"])
    parts = [
        text[start:end].decode(errors="replace")
        for start, end in pairwise([*boundaries, None])
    ]
    char_offsets = list(accumulate(map(len, parts)))
    remaining = "".join(parts[::2])
    removed_spans = list(zip(char_offsets[::2], char_offsets[1::2], sources))
    return (remaining if parts[-1] else remaining.rstrip(whitespace)), removed_spans
