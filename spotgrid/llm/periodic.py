"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in text.

Uses internal pattern matching, as in Kociumaka, Radoszewski, Rytter and Waleń, "Internal
Pattern Matching Queries in a Text and Applications" (2015).

1. A run with a period in ``[size, 2 * size)`` contains a full block of length ``size``, aligned to
   a multiple of ``size``, that recurs one period later. For each power of two, every aligned block
   is therefore queried for occurrences within that window of offsets.
2. A block's occurrences form a suffix array interval, and a wavelet tree over the suffix array
   returns the first two in the window. The occurrences in a window form an arithmetic progression.
3. A single occurrence gives a candidate period. Multiple occurrences mean the block is itself
   periodic, so a longer period must align the start or end positions of that inner repetition.
4. Each candidate is extended in both directions and accepted as a run if it is long enough.

Every step is exact, and a text of ``n`` words needs fewer than ``n`` queries no matter how
repetitive it is. Runs never span texts, so no shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spotgrid.llm.arrays import (
    changes,
    to_list_array,
    concat_ranges,
    chunk_texts,
    iter_utf8_bytes,
)
from spotgrid.llm.frames import unique_column_name
from spotgrid.llm.suffixes import SuffixArray, WaveletTree
from spotgrid.llm.words import Words, encode_words

_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})


@dataclass(frozen=True)
class RunSearchConfig:
    """Run detection thresholds: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")

    @property
    def first_level(self) -> int:
        """Log2 of the smallest block size to search, chosen so that any run fits three blocks."""
        return max(self.min_words // 3, 1).bit_length() - 1


def collapse_periodic_runs(
    docs: DataFrame,
    config: RunSearchConfig = RunSearchConfig(),
    text_column: str = "text",
    runs_column: str = "runs",
) -> DataFrame:
    """Return all rows of ``docs`` with each periodic run in the text collapsed to its first period.

    Words are split on ASCII whitespace and compared verbatim. A run is a maximal word span: neither
    adjacent word continues its smallest period. ``runs_column`` lists all runs as
    ``(start, length, period)``, measured in words of the original text and sorted by start, then
    period. An existing column of that name is overwritten. Runs may overlap or nest. A word and its
    preceding whitespace are removed if the word falls after the first period of any run.

    Texts without runs, including null and empty texts, are unchanged. Rows are processed
    independently, so ids and duplicate rows have no effect. A task holds an entire text in memory
    and needs about 300 bytes per word.
    """
    result_column = unique_column_name(docs, "found")
    text = F.col(text_column).cast("string")
    # Wrap the UDF in a generator so that a downstream filter on its result does not re-evaluate it.
    result_df = docs.withColumn(
        result_column, F.explode(F.array(_find_and_collapse_runs(text, config)))
    )
    collapsed = F.col(result_column)["collapsed"]
    runs = F.col(result_column)["runs"]
    updated_columns = {text_column: F.coalesce(collapsed, text), runs_column: runs}
    return result_df.withColumns(updated_columns).drop(result_column)


def find_runs(words: Words, config: RunSearchConfig) -> np.ndarray:
    """Return all runs, sorted, as an array with rows text index, start, length and period."""
    # Give each text a disjoint alphabet and a unique sentinel so that matches cannot span texts.
    text_indices = np.arange(len(words.sizes))
    text_offsets = words.offsets[:-1] + text_indices
    symbols = np.repeat(text_indices << 32, words.sizes + 1)
    symbols[concat_ranges(text_offsets, words.sizes)] += words.hashes + 1

    suffix_array = SuffixArray(symbols)
    positions, periods = _find_candidates(suffix_array, config.first_level)
    starts, ends = suffix_array.extent(positions, periods)
    is_long_enough = ends - starts >= np.maximum(
        config.min_words, config.min_repeats * periods
    )
    runs = np.unique(np.stack((starts, ends, periods))[:, is_long_enough], axis=1)
    # Deduplicate spans that were also found at multiples of their period. Among runs with the same
    # start, the longer run has the longer period, so the result is also sorted by period.
    starts, ends, periods = runs[:, changes(runs[0], runs[1])]
    run_text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    return np.stack(
        (
            run_text_indices,
            starts - text_offsets[run_text_indices],
            ends - starts,
            periods,
        )
    )


def _find_candidates(
    suffix_array: SuffixArray, first_level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods.

    Every run contains at least one candidate position paired with the run's smallest period.
    """
    num_symbols = len(suffix_array.order)
    queries = [np.empty((5, 0), np.int64)]
    for level in range(first_level, len(suffix_array.ranks)):
        size = 1 << level
        starts = np.arange(0, num_symbols, size)
        lows, highs = suffix_array.occurrences(starts, level)
        windows = (
            [(1, size), (size, 2 * size)]
            if level == first_level
            else [(size, 2 * size)]
        )
        for min_offset, max_offset in windows:
            window_queries = (
                starts,
                lows,
                highs,
                starts + min_offset,
                np.minimum(starts + max_offset, num_symbols),
            )
            queries.append(np.stack(window_queries)[:, highs - lows > 1])
    starts, lows, highs, window_starts, window_ends = np.concatenate(queries, axis=1)

    tree = WaveletTree(suffix_array.order)
    first_matches = tree.successor(lows, highs, window_starts)
    second_matches = tree.successor(lows, highs, first_matches + 1)
    periodic_indices = np.flatnonzero(second_matches < window_ends)
    inner_periods = (second_matches - first_matches)[periodic_indices]
    block_extents, match_extents = (
        np.stack(suffix_array.extent(pos[periodic_indices], inner_periods))
        for pos in (starts, first_matches)
    )

    query_indices = np.concatenate(
        (np.arange(len(starts)), periodic_indices, periodic_indices)
    )
    periods = np.concatenate((first_matches - starts, *(match_extents - block_extents)))
    in_window = (periods > 0) & (
        starts[query_indices] + periods < window_ends[query_indices]
    )
    return starts[query_indices[in_window]], periods[in_window]


def _find_and_collapse_runs(text: Column, config: RunSearchConfig) -> Column:
    """Return a struct of the text's ``runs`` and ``collapsed`` text (null if there are no runs)."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        words = encode_words(texts)
        text_indices, *runs = find_runs(words, config)
        runs_by_text = to_list_array(
            pa.StructArray.from_arrays(runs, type=_RUN_TYPE),
            np.bincount(text_indices, minlength=len(texts)),
        )
        word_ends = np.split(words.ends, words.offsets[1:-1])
        collapsed = map(
            _collapse_text, iter_utf8_bytes(texts), word_ends, runs_by_text.to_pylist()
        )
        return pa.StructArray.from_arrays(
            [runs_by_text, pa.array(collapsed, pa.string())], type=_RESULT_TYPE
        )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def collapse_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    return collapse_runs_udf(text)


def _collapse_text(text: bytes, word_ends: np.ndarray, runs: list[dict]) -> str | None:
    drop_ranges = sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    )
    retained_parts, offset = [], 0
    for drop_start, drop_end in drop_ranges:
        retained_parts.append(text[offset : word_ends[drop_start - 1]])
        offset = max(offset, word_ends[drop_end - 1])
    return (
        b"".join([*retained_parts, text[offset:]]).decode(errors="replace")
        if runs
        else None
    )
