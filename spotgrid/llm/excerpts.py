"""Verify query excerpts (``askers``) against earlier, aligned source excerpts (``holders``).

An inverted index stores one bit per shingle and source. Summing those bits over a query's windows
finds, for hundreds of sources at once, where few enough shingles are missing for a match. This
filter has no false negatives and passes few false positives to the exact similarity check.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spotgrid.llm.arrays import changes, splitmix64, chunk_by_size, concat_ranges
from spotgrid.llm.compact_windows import sliding_jaccard
from spotgrid.llm.words import shingles

if TYPE_CHECKING:
    from spotgrid.llm.passages import PassageSearchConfig

_QUERIES_PER_BATCH = 128
_SOURCES_PER_BATCH = 256
_WORDS_PER_BATCH = 1 << 15


class Excerpts(NamedTuple):
    """Rows of ``words``, sorted by tile and text. ``inside`` masks the words within the text."""

    words: np.ndarray
    inside: np.ndarray
    tiles: np.ndarray

    def take(self, rows: np.ndarray) -> Excerpts:
        return Excerpts(*(column[rows] for column in self))

    def holds(self, count: int) -> np.ndarray:
        """Return a mask of the positions where a window of ``count`` words fits in the text."""
        end_inside = self.inside[:, count - 1 :]
        return self.inside[:, : end_inside.shape[1]] & end_inside


def find_matches(
    askers: Excerpts,
    holders: Excerpts,
    source_ends: np.ndarray,
    uncut_mask: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query rows, matching source rows of the same tile, and the spans ``begin:end``.

    Each query is compared with the sources before its row offset in ``source_ends``. A match is
    reported only if it covers a word set in ``uncut_mask``; its span is then cleared in place.
    """
    index = _ShingleIndex(askers, holders, source_ends, search)
    candidates = np.flatnonzero(index.promising.any(axis=1))
    for source_offset in range(0, index.ranks.max(), _SOURCES_PER_BATCH):
        open_windows = index.promising[candidates] & _has_uncut_words(
            uncut_mask[candidates], search
        )
        candidates = candidates[
            open_windows.any(axis=1) & (index.ranks[candidates] > source_offset)
        ]
        for start in range(0, len(candidates), _QUERIES_PER_BATCH):
            batch = candidates[start : start + _QUERIES_PER_BATCH]
            for query, source in _iter_candidate_pairs(
                batch, index.cutting(batch, source_offset), uncut_mask, search
            ):
                source = index.first_holders[query] + source_offset + source
                pair, begin, end = _verified(
                    askers.take(query), holders.take(source), search
                )
                is_new = (
                    between(begin, end, uncut_mask.shape[1]) & uncut_mask[query[pair]]
                ).any(axis=1)
                pair = pair[is_new]
                begin = begin[is_new]
                end = end[is_new]
                uncut_mask[
                    np.repeat(query[pair], end - begin),
                    concat_ranges(begin, end - begin),
                ] = False
                yield query[pair], source[pair], begin, end


def trim_runs(
    query_shingles: np.ndarray,
    source_shingles: np.ndarray,
    starts: np.ndarray,
    row_ids: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive window starts into spans, trimmed to the first and last shared shingle."""
    salt = splitmix64(row_ids[: len(query_shingles)])
    shared = np.flatnonzero(
        pc.is_in(pa.array(query_shingles ^ salt), pa.array(source_shingles ^ salt))
    )
    is_run_start = changes(starts - np.arange(len(starts)), row_ids[starts])
    begins = shared[np.searchsorted(shared, starts[is_run_start])]
    ends = shared[
        np.searchsorted(shared, starts[np.roll(is_run_start, -1)] + search.width) - 1
    ]
    ends = ends + search.shingle_words
    long_enough = ends - begins >= search.min_words
    return begins[long_enough], ends[long_enough]


def between(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` for each range, true within ``begin:end``."""
    positions = np.arange(size)
    return (begins[:, None] <= positions) & (positions < ends[:, None])


class _ShingleIndex:
    """Bitmap index from each query shingle to the earlier sources of its tile that contain it.

    Attributes:
        first_holders: The first source row in each query's tile.
        ranks: The number of sources in that tile that precede the query.
        promising: Mask of the window starts that could match the union of those sources' shingles.
    """

    def __init__(
        self,
        askers: Excerpts,
        holders: Excerpts,
        source_ends: np.ndarray,
        search: PassageSearchConfig,
    ) -> None:
        self._search = search
        self.first_holders = np.searchsorted(holders.tiles, askers.tiles)
        self.ranks = source_ends - self.first_holders
        combined = Excerpts(*map(np.concatenate, zip(holders, askers)))
        source_codes, query_codes = np.split(
            _encode_shingles(combined, search), [len(holders.words)]
        )
        max_codes = np.append(-1, np.maximum.accumulate(source_codes.max(axis=1)))
        seen = query_codes <= max_codes[source_ends, None]
        self._chains = _find_chain_ends(query_codes, search.width)
        query_counts = _count_window_overlaps(
            *self._chains, search.width
        ) * askers.holds(search.min_words)
        self._most = query_counts.max(axis=1)
        self._fewest = _count_window_overlaps(
            *_find_chain_ends(source_codes, search.width), search.width
        ).min(axis=1)

        tile_min_counts = np.full(combined.tiles.max() + 1, search.width)
        np.minimum.at(tile_min_counts, holders.tiles, self._fewest)
        max_missing = _max_missing_shingles(
            query_counts, tile_min_counts[askers.tiles, None], search
        )
        is_candidate = (
            _count_window_overlaps(*self._chains & ~seen, search.width) <= max_missing
        ) & (query_counts > 0)
        self.promising = _trim_to_shared_shingles(is_candidate, seen)

        # Bitmap row 0 is reserved for shingles that no earlier source contains, and stays zero.
        is_needed = np.bincount(query_codes[seen], minlength=max_codes[-1] + 1) > 0
        bitmap_rows = np.cumsum(is_needed) * is_needed
        self._rows = bitmap_rows.take(query_codes, mode="clip") * seen
        positions = np.arange(len(source_codes)) - np.searchsorted(
            holders.tiles, holders.tiles
        )
        self._bits = np.zeros(
            (bitmap_rows.max() + 1, 8 * (positions.max() // 64 + 1)), np.uint8
        )
        flat = self._bits.ravel()
        for bit in range(8):
            mask = positions % 8 == bit
            flat[
                bitmap_rows[source_codes[mask]] * self._bits.shape[1]
                + positions[mask, None] // 8
            ] |= (0x80 >> bit)
        self._bits[0] = 0

    def cutting(self, askers: np.ndarray, source_offset: int) -> np.ndarray:
        """Return a bitmap of candidate sources from ``source_offset``, per query and window."""
        ranks = self.ranks[askers, None]
        positions = np.arange(
            source_offset,
            min(source_offset + _SOURCES_PER_BATCH, 64 * math.ceil(ranks.max() / 64)),
        )
        present = self._bits[:, source_offset // 8 : positions[-1] // 8 + 1][
            self._rows[askers]
        ]
        # Pack several counters into each machine word; the dtype is wide enough to avoid overflow.
        counter_dtype = np.min_scalar_type(present.shape[1])
        absent = np.unpackbits(~present * self._chains[:, askers, :, None])
        absent = absent.astype(counter_dtype, copy=False).reshape(
            2, *present.shape[:2], -1
        )
        missing = _count_window_overlaps(
            *absent.view(np.uint64), self._search.width, np.uint64
        ).view(counter_dtype)
        min_counts = self._fewest.take(
            self.first_holders[askers, None] + positions, mode="clip"
        )
        max_missing = _max_missing_shingles(
            self._most[askers, None], min_counts, self._search
        )
        limits = ((max_missing + 1) * (positions < ranks)).astype(counter_dtype)
        candidate_bits = np.packbits(missing < limits[:, None]).view(np.uint64)
        candidate_bits = (
            candidate_bits.reshape(*missing.shape[:2], -1)
            * self.promising[askers, :, None]
        )
        return _trim_to_shared_shingles(candidate_bits, present.view(np.uint64))


def _iter_candidate_pairs(
    askers: np.ndarray,
    candidate_bits: np.ndarray,
    uncut_mask: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, source) pairs that may match words still set in ``uncut_mask``."""
    pending = np.ones((len(askers), 64 * candidate_bits.shape[2]), bool)
    sources_per_query = 1
    while True:
        open_windows = _has_uncut_words(uncut_mask[askers], search)
        source_bits = np.bitwise_or.reduce(
            candidate_bits * open_windows[:, :, None], axis=1
        )
        pending &= np.unpackbits(source_bits.view(np.uint8), axis=1).view(bool)
        query, source = np.nonzero(pending)
        if not len(query):
            return
        is_next = (
            np.arange(len(query)) - np.searchsorted(query, query) < sources_per_query
        )
        query, source = query[is_next], source[is_next]
        pending[query, source], sources_per_query = False, 2 * sources_per_query
        for chunk in chunk_by_size(
            np.full(len(query), uncut_mask.shape[1]), _WORDS_PER_BATCH
        ):
            yield askers[query[chunk]], source[chunk]


def _verified(
    askers: Excerpts, holders: Excerpts, search: PassageSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return the row and ``begin:end`` span of each passage that passes the exact Jaccard check."""
    size = askers.words.shape[1]
    mismatch_padding = askers.words ^ ~np.arange(size, dtype=np.int32)
    aligned = np.where(holders.inside & askers.inside, holders.words, mismatch_padding)
    query_shingles, source_shingles = (
        shingles(words.ravel(), search.shingle_words)
        for words in (askers.words, aligned)
    )
    row, position = np.nonzero(askers.holds(search.min_words))
    starts = row * size + position
    starts = starts[
        sliding_jaccard(query_shingles, source_shingles, search.width)[starts]
        >= search.similarity
    ]
    begins, ends = trim_runs(
        query_shingles, source_shingles, starts, np.arange(aligned.size) // size, search
    )
    row = begins // size
    return row, begins - row * size, ends - row * size


def _trim_to_shared_shingles(candidates: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Trim runs of candidate window starts so that each begins and ends with a ``shared`` shingle.

    Positions run along the second axis. Values are booleans, or bits packed into machine words.
    """

    def forward_fill(seeds: np.ndarray, runs: np.ndarray) -> np.ndarray:
        filled, contiguous = seeds & runs, runs.copy()
        for step in 1 << np.arange((runs.shape[1] - 1).bit_length()):
            filled[:, step:] |= contiguous[:, step:] & filled[:, :-step]
            contiguous[:, step:] = contiguous[:, step:] & contiguous[:, :-step]
        return filled

    num_windows = candidates.shape[1]
    backfilled = forward_fill(
        shared[:, ::-1][:, :num_windows], candidates[:, ::-1].copy()
    )[:, ::-1]
    return forward_fill(shared[:, :num_windows], candidates) & backfilled


def _max_missing_shingles(
    query_counts: np.ndarray, source_counts: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return how many query shingles a similar window can lack, given distinct shingle counts."""
    similarity = search.similarity
    upper_bound = (
        query_counts - similarity * np.maximum(source_counts, similarity * query_counts)
    ) / (1 + similarity)
    return np.maximum(np.floor(upper_bound + 1e-9), -1)


def _encode_shingles(excerpts: Excerpts, search: PassageSearchConfig) -> np.ndarray:
    """Dictionary-encode shingles by first occurrence, per tile; out-of-text ones are all unique."""
    positions = np.arange(excerpts.words.size).reshape(excerpts.words.shape)
    is_complete = excerpts.holds(search.shingle_words)
    positions = positions[:, : is_complete.shape[1]]
    hashes = shingles(excerpts.words.ravel(), search.shingle_words).take(positions)
    hashes = np.where(
        is_complete,
        hashes ^ splitmix64(excerpts.tiles)[:, None],
        positions.view(np.uint64),
    )
    return (
        pa.array(hashes.ravel())
        .dictionary_encode()
        .indices.to_numpy()
        .reshape(hashes.shape)
    )


def _find_chain_ends(rows: np.ndarray, width: int) -> np.ndarray:
    """Return masks of the first and last position of each chain of equal values.

    A chain is a maximal sequence of occurrences at most ``width`` positions apart. A window
    contains a value if and only if it overlaps one of that value's chains.
    """
    ends = np.ones((2, *rows.shape), bool)
    sorted_rows = np.sort(rows, axis=1)
    differs = sorted_rows[:, 1:] != sorted_rows[:, :-1]
    duplicate_rows = np.flatnonzero(~differs.all(axis=1))
    positions = np.argsort(rows[duplicate_rows], axis=1, kind="stable")
    breaks = differs[duplicate_rows] | (np.diff(positions) > width)
    ends[0, duplicate_rows[:, None], positions[:, 1:]] = ends[
        1, duplicate_rows[:, None], positions[:, :-1]
    ] = breaks
    return ends


def _count_window_overlaps(
    start_mask: np.ndarray, end_mask: np.ndarray, width: int, kind=np.int32
) -> np.ndarray:
    """Count the intervals overlapping each sliding window of ``width`` along the second axis."""
    counts = np.cumsum(start_mask, axis=1, dtype=kind)[:, width - 1 :]
    counts[:, 1:] -= np.cumsum(end_mask[:, :-width], axis=1, dtype=kind)
    return counts


def _has_uncut_words(uncut_mask: np.ndarray, search: PassageSearchConfig) -> np.ndarray:
    return _count_window_overlaps(uncut_mask, uncut_mask, search.min_words) > 0
