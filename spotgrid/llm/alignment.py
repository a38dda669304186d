"""Align two tokenizations of each text, as required for cross-tokenizer distillation.

Tokens from the two tokenizers are linked when their byte ranges overlap. Each connected component
forms a group: the shortest span of text that both tokenizations cover with whole tokens. Groups are
found by pointer jumping: every token points to the rightmost token it overlaps, the pointers are
doubled until they converge, and the terminal token becomes the group label.

Texts are aligned within their partition. Only link counts are shuffled; they measure a link's
support in the corpus and identify the best token mapping between the two vocabularies.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.llm.arrays import changes, flattened, to_list_array, concat_ranges
from spotgrid.llm.frames import (
    select_id_and_text,
    skew_aware_join,
    scratch_tables,
    staged,
    unique_column_name,
)
from spotgrid.llm.tokenization import Tokenizer, tokenize_batches
from spotgrid.operators.tuning import MAX_BROADCAST_ROWS

_GROUPS_SCHEMA = (
    "array<struct<start: int, end: int, a_ids: array<int>, b_ids: array<int>>>"
)
_LINKS_SCHEMA = "array<struct<a_id: int, b_id: int, times: int>>"
_PAIR_KEYS = ["a_id", "b_id"]


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    compact: bool = False,
) -> DataFrame:
    """Align two tokenizations of each row's text, returning ``(id, n_a, n_b, groups, links)``.

    Each text is tokenized with a leading space. ``groups`` contains ``(start, end, a_ids, b_ids)``
    in text order, with byte offsets relative to that space. If ``compact`` is set, it is a single
    string of token ids, such as ``1,2|3;4|5,6``, which is several times cheaper to shuffle and
    store. ``links`` contains ``(a_id, b_id, times)`` for each pair of ids whose tokens overlap.

    A text has no tokens if it is null or empty, or if either tokenization fails to round-trip, as
    with U+2581 in SentencePiece. Duplicate rows and rows with a null id are aligned normally. Each
    text is processed whole by one task, using about 100 bytes of memory per input byte.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    groups_type = "string" if compact else _GROUPS_SCHEMA
    schema = f"id long, n_a long, n_b long, groups {groups_type}, links {_LINKS_SCHEMA}"
    aligned = texts.mapInArrow(partial(_align_batches, a, b, compact), schema)
    return aligned.withColumnRenamed("id", id_column)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count links per token id pair across all rows, returning ``(a_id, b_id, count, is_best)``.

    ``is_best`` marks the most frequent pair for each ``b_id``, including ties. These pairs map one
    vocabulary onto the other. The number of pairs per ``b_id`` is bounded by A's vocabulary size.
    """
    counts = (
        aligned.select(F.inline("links"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("times").alias("count"))
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def with_link_support(
    aligned: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Replace the ``links`` column with ``n_links``, ``n_best`` and ``count_sum``.

    These are the row's number of links, its number of links marked ``is_best``, and the sum of its
    links' counts from :func:`count_links`. All are zero for a row without links. The input is
    computed once and materialized to shared storage, so drop unneeded columns first.
    """
    row_id_column = unique_column_name(aligned, "row")
    aggregations = {
        "n_links": F.sum("times"),
        "n_best": F.expr("sum(if(is_best, times, 0))"),
        "count_sum": F.expr("sum(times * count)"),
    }
    with scratch_tables(aligned.sparkSession) as stage:
        indexed_df = stage(
            aligned.withColumn(row_id_column, F.monotonically_increasing_id())
        )
        counts = stage(count_links(indexed_df))
        links = skew_aware_join(
            indexed_df.select(row_id_column, F.inline("links")),
            counts,
            _PAIR_KEYS,
            max_broadcast,
        )
        support = links.groupBy(row_id_column).agg(
            *(agg.alias(name) for name, agg in aggregations.items())
        )
        joined_df = indexed_df.drop("links", *aggregations).join(
            support.hint("merge"), row_id_column, "left"
        )
        filled_df = joined_df.withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in aggregations}
        )
        return staged(filled_df.drop(row_id_column))


def find_terminal_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each A and B token, the index of the last A token in its group.

    The inputs are token end offsets and must cover the same bytes. A group's last A and B tokens
    would point at each other, so the A token points at itself to break the cycle.
    """
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    n_a = len(a_ends)
    a_successors = np.where(b_ends[a_to_b] == a_ends, np.arange(n_a), n_a + a_to_b)
    successors = np.concatenate((a_successors, b_to_a))
    while not np.array_equal(doubled := successors.take(successors), successors):
        successors = doubled
    return successors[:n_a], successors[n_a:]


class _TokenBatch:
    """One tokenizer's output for a batch, with byte offsets into the concatenated texts."""

    def __init__(self, token_lists: pa.ListArray, tokenizer: Tokenizer) -> None:
        self.ids, self.counts = flattened(token_lists)
        self.texts = np.repeat(np.arange(len(token_lists)), self.counts)
        self.vocabulary = len(tokenizer.token_bytes)
        sizes = pc.binary_length(tokenizer.token_bytes).to_numpy().take(self.ids)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes


def _align_batches(
    one: Tokenizer, other: Tokenizer, compact: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_size = max(len(one.token_bytes), len(other.token_bytes))
    make_groups = (
        partial(_serialize_groups, _build_prefixed_ids(vocab_size))
        if compact
        else _build_groups
    )
    for batch, encodings in tokenize_batches(batches, (one, other)):
        a, b = map(_TokenBatch, encodings, (one, other))
        groups = make_groups(a, b, find_terminal_tokens(a.ends, b.ends))
        columns = {"id": batch["id"], "n_a": a.counts, "n_b": b.counts}
        yield pa.record_batch(columns | {"groups": groups, "links": _build_links(a, b)})


def _build_groups(
    a: _TokenBatch, b: _TokenBatch, labels: tuple[np.ndarray, np.ndarray]
) -> pa.ListArray:
    a_offsets, b_offsets = (np.flatnonzero(changes(side)) for side in labels)
    text_indices = a.texts[a_offsets]
    starts = a.starts[a_offsets]
    ends = a.ends[labels[0][a_offsets]]
    text_starts = np.maximum.accumulate(starts * changes(text_indices))
    fields = {
        "start": (starts - text_starts).astype(np.int32),
        "end": (ends - text_starts).astype(np.int32),
        "a_ids": to_list_array(a.ids, np.diff(a_offsets, append=len(a.ids))),
        "b_ids": to_list_array(b.ids, np.diff(b_offsets, append=len(b.ids))),
    }
    return _by_text(fields, text_indices, len(a.counts))


def _serialize_groups(
    signed_ids: pa.Array,
    a: _TokenBatch,
    b: _TokenBatch,
    labels: tuple[np.ndarray, np.ndarray],
) -> pa.Array:
    """Serialize each text's token ids in group order, prefixing each id with its delimiter."""
    # A text's first token also starts a group, so an A token's prefix index is the sum of both flags.
    a_prefixes = changes(labels[0]).astype(np.int64) + changes(a.texts)
    b_prefixes = 3 * changes(labels[1])
    vocab_size = max(a.vocabulary, b.vocabulary)
    indices = np.concatenate(
        (a_prefixes * vocab_size + a.ids, b_prefixes * vocab_size + b.ids)
    )
    ordered_indices = indices.take(np.argsort(np.concatenate(labels), kind="stable"))
    return pc.binary_join(
        to_list_array(signed_ids.take(ordered_indices), a.counts + b.counts), ""
    )


def _build_prefixed_ids(vocab_size: int) -> pa.Array:
    """Build a lookup table of ids with each prefix: same side, new group, new text, start of B."""
    prefixes = (",", ";", "", "|")
    return pa.array(
        [f"{prefix}{token_id}" for prefix in prefixes for token_id in range(vocab_size)]
    )


def _build_links(a: _TokenBatch, b: _TokenBatch) -> pa.ListArray:
    first_overlaps = np.searchsorted(b.ends, a.starts, "right")
    n_overlaps = np.searchsorted(b.ends, a.ends) - first_overlaps + 1
    links = (
        a.texts.repeat(n_overlaps),
        a.ids.repeat(n_overlaps),
        b.ids[concat_ranges(first_overlaps, n_overlaps)],
    )
    shape = (len(a.counts), a.vocabulary, b.vocabulary)
    unique_links, counts = np.unique(
        np.ravel_multi_index(links, shape), return_counts=True
    )
    text_indices, a_ids, b_ids = np.array(
        np.unravel_index(unique_links, shape), np.int32
    )
    fields = {"a_id": a_ids, "b_id": b_ids, "times": counts.astype(np.int32)}
    return _by_text(fields, text_indices, len(a.counts))


def _by_text(fields: dict, text_indices: np.ndarray, n_texts: int) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.bincount(text_indices, minlength=n_texts))
