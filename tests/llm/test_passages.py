"""Tests for repeated passage removal and its components against reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest

from spotgrid.llm import excerpts, passages, queries, variants
from spotgrid.llm.compact_windows import find_compact_windows, sliding_jaccard
from spotgrid.llm.passages import PassageSearchConfig, remove_repeated_passages
from tests.building import collect_dicts, rows
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    count_id_text_pairs,
    keeps_clashing_columns,
    prose,
    make_texts_df,
    with_conflicting_columns,
    words,
)


def tree_nodes(ranks: list[int], left: int, right: int, min_width: int) -> list[tuple]:
    if right - left < min_width:
        return []
    root = min(range(left, right), key=ranks.__getitem__)
    descendants = tree_nodes(ranks, left, root, min_width) + tree_nodes(
        ranks, root + 1, right, min_width
    )
    next_tie = next(
        (i for i in range(root + 1, right) if ranks[i] == ranks[root]), right
    )
    return [(left, root, right, next_tie), *descendants]


@pytest.mark.parametrize("values", [1, 3, 10**6])
def test_compact_windows_match_cartesian_tree_nodes(values):
    ranks = np.random.default_rng(values).integers(values, size=400)
    starts = np.array([0, 150, 153, 160])
    ends = np.array([150, 153, 160, 400])
    expected = [
        node
        for span in zip(starts, ends)
        for node in tree_nodes(ranks.tolist(), *span, 7)
    ]
    assert sorted(map(tuple, find_compact_windows(ranks, starts, ends, 7).T)) == sorted(
        expected
    )


def test_periodic_text_generates_fewer_windows_than_prose():
    def count_windows(text: str) -> int:
        batch = pa.record_batch({"id": [1], "text": [text]})
        return sum(map(len, passages._generate_windows(batch, PassageSearchConfig())))

    assert count_windows("tick tock " * 5000) == 6
    assert count_windows(prose(1, 10_000)) == pytest.approx(
        6 * 2 * 10_000 / 47, rel=0.1
    )


def test_sliding_jaccard_matches_set_based_jaccard():
    left, right = np.random.default_rng(1).integers(12, size=(2, 200))
    sets = [(set(left[i : i + 9]), set(right[i : i + 9])) for i in range(192)]
    assert sliding_jaccard(left, right, 9).tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]
    assert sliding_jaccard(left[:5], right[:5], 9).size == 0


def assert_matches_reference_search(
    docs: list[tuple], result: list[dict], min_words: int
) -> None:
    """Assert all exact repeats are removed and removed spans start and end with seen shingles."""
    by_id = {row["doc_id"]: row for row in result}
    seen_windows, seen_shingles = set(), set()
    for doc_id, text in sorted(docs):
        lowered, removed_spans = text.lower().split(), by_id[doc_id]["removed"]
        is_removed = [False] * len(lowered)
        for span in removed_spans:
            start, end = (
                len(text[: span[bound]].split()) for bound in ("start", "end")
            )
            is_removed[start:end] = [True] * (end - start)
            assert end - start >= min_words
            assert {
                tuple(lowered[start : start + 5]),
                tuple(lowered[end - 5 : end]),
            } <= seen_shingles
        tokens = text.split()
        assert by_id[doc_id]["text"].split() == [
            w for w, removed in zip(tokens, is_removed) if not removed
        ]
        windows = [
            tuple(tokens[i : i + min_words]) for i in range(len(tokens) - min_words + 1)
        ]
        for start, window in enumerate(windows):
            assert window not in seen_windows or all(
                is_removed[start : start + min_words]
            ), (doc_id, start)
        seen_windows.update(windows)
        seen_shingles.update(tuple(lowered[i : i + 5]) for i in range(len(lowered)))


def test_query_removes_all_exact_repeats(spark, medium_data):
    docs = rows(queries.read_input(spark, medium_data, "documents"), "doc_id", "text")
    result = collect_dicts(queries.substring_dedup(spark, medium_data))
    assert_matches_reference_search(docs, result, 50)
    assert 0 < sum(row["has_repeats"] for row in result) < len(docs) / 3


def test_finds_passages_composed_of_common_lines(spark):
    rng = random.Random(1)
    lines = [prose(seed, rng.randint(5, 14)) for seed in range(8)]
    lines += ["na " * 9, "tick tock " * 4]
    docs = [(doc_id, "\n".join(rng.choices(lines, k=5))) for doc_id in range(150)]
    config = PassageSearchConfig(min_words=20, hashes=2, min_collisions=2)
    result = collect_dicts(remove_repeated_passages(make_texts_df(spark, docs), config))
    assert_matches_reference_search(docs, result, 20)


def test_recall_is_high_at_similarity_threshold(spark):
    """Changing the middle of 60 words gives every 50-word window a Jaccard index of 41 / 51."""
    docs = []
    for seed in range(200):
        passage = words(seed, 60)
        edited = [*words(1000 + seed, 30), *passage[:30], "changed", *passage[31:]]
        docs += [(2 * seed, " ".join(passage)), (2 * seed + 1, " ".join(edited))]
    result_df = remove_repeated_passages(make_texts_df(spark, docs)).filter(
        "size(removed) > 0"
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    actual = rows(result_df, "doc_id", "text")
    assert len(actual) >= 194 and all(
        text == prose(1000 + doc_id // 2, 30) for doc_id, text in actual
    )


def brute_force_removed_words(copies: list[list[str]]) -> list[set[int]]:
    """Return the word positions to remove from each aligned copy, given all earlier copies."""
    shingles = [
        [tuple(copy[i : i + 5]) for i in range(len(copy) - 4)] for copy in copies
    ]
    bits = {shingle: 1 << index for index, shingle in enumerate(set().union(*shingles))}
    shingles = [
        [bits[shingle] for shingle in copy_shingles] for copy_shingles in shingles
    ]
    windows = [
        [sum(set(masks[i : i + 46])) for i in range(len(masks) - 45)]
        for masks in shingles
    ]
    removed_positions = [set() for _ in copies]
    for earlier, later in combinations(range(len(copies)), 2):
        pairs = zip(windows[earlier], windows[later])
        similar = [(a & b).bit_count() / (a | b).bit_count() >= 0.8 for a, b in pairs]
        for is_similar, run in groupby(range(len(similar)), similar.__getitem__):
            if is_similar:
                run = list(run)
                covered = range(run[0], run[-1] + 46)
                shared = [
                    i for i in covered if shingles[earlier][i] == shingles[later][i]
                ]
                if shared[-1] + 5 - shared[0] >= 50:
                    removed_positions[later].update(range(shared[0], shared[-1] + 5))
    return removed_positions


@pytest.mark.parametrize("tile_side", [variants._TILE_SIDE, 40])
def test_removal_in_near_duplicate_clusters_approximates_brute_force(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(variants, "_TILE_SIDE", tile_side)
    rng, copies, expected = random.Random(1), [], []
    for seed in range(6):
        cluster = [[f"before{n}", *words(seed, 60), f"after{n}"] for n in range(200)]
        for index, copy in enumerate(cluster):
            copy[rng.randint(1, 60)] = f"changed{index}"
        copies += cluster
        expected += brute_force_removed_words(cluster)
    texts = list(map(" ".join, copies))
    actual = [set() for _ in texts]
    for row in collect_dicts(
        remove_repeated_passages(make_texts_df(spark, enumerate(texts)))
    ):
        for span in row["removed"]:
            bounds = (
                len(texts[row["doc_id"]][: span[bound]].split())
                for bound in ("start", "end")
            )
            actual[row["doc_id"]].update(range(*bounds))
    assert all(removed <= reference for removed, reference in zip(actual, expected))
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected)) > 0


def test_finds_source_despite_earlier_partial_matches(spark):
    passage = words(1, 60)
    partials = [[*words(2, 60), *passage[:40]], [*passage[20:], *words(3, 60)]]
    partials += [
        [*words(10 + n, 9), *passage[n : n + 42], *words(40 + n, 9)] for n in range(19)
    ]
    unchanged = list(enumerate(map(" ".join, [*partials, passage])))
    edited = " ".join(["Kept", *passage[:30], "changed", *passage[31:]])
    result = collect_dicts(
        remove_repeated_passages(make_texts_df(spark, [*unchanged, (99, edited)]))
    )
    assert count_id_text_pairs(result) == Counter([*unchanged, (99, "Kept")])


def test_removes_all_repeats_from_documents_with_few_distinct_lines(spark):
    rng = random.Random(2)
    lines = [prose(seed, 12) for seed in range(30)]
    docs = [(doc_id, "\n".join(rng.sample(lines, 8))) for doc_id in range(2000)]
    result = collect_dicts(remove_repeated_passages(make_texts_df(spark, docs)))
    assert_matches_reference_search(docs, result, 50)
    assert 0 < sum(bool(row["removed"]) for row in result) < 200


def generate_edited_excerpts(
    seed: int, count: int, shifting: bool, size: int = 114
) -> excerpts.Excerpts:
    """Generate copies of a passage containing a periodic run, with edits from a shared pool."""
    rng, copies = random.Random(seed), []
    for _ in range(count):
        copy = [*range(1, 30), *[30, 31, 32] * 4, *range(33, 140)]
        for pos in rng.sample(range(0, size, 3), rng.randint(0, 5)):
            n_inserted, n_deleted = (
                (rng.randint(0, 1), rng.randint(0, 2)) if shifting else (1, 1)
            )
            copy[pos : pos + n_deleted] = [-pos] * n_inserted
        copies.append(copy[:size])
    bounds = [(rng.choice([0, 0, 20]), size - rng.choice([0, 0, 15])) for _ in copies]
    mask = excerpts.between(*np.transpose(bounds), size)
    return excerpts.Excerpts(
        np.array(copies, np.int32) * mask, mask, np.zeros(count, np.int64)
    )


@pytest.mark.parametrize(("shifting", "share"), [(False, 1 / 10), (True, 1 / 3)])
def test_shingle_index_prunes_candidates_without_losing_recall(
    monkeypatch, shifting, share
):
    """The index does not store shingle positions, so it prunes less when edits shift words."""
    probes = generate_edited_excerpts(1, 60, shifting)
    candidates = generate_edited_excerpts(2, 300, shifting)
    earlier_counts = 5 * np.arange(60)
    expected = probes.inside.copy()
    config = PassageSearchConfig()
    for probe_index, count in enumerate(earlier_counts[1:], 1):
        pairs = probes.take(np.full(count, probe_index)), candidates.take(
            np.arange(count)
        )
        for _, start, end in zip(*excerpts._verified(*pairs, config)):
            expected[probe_index, start:end] = False

    def verify_spy(probe_batch, candidate_batch, config, verify=excerpts._verified):
        batch_sizes.append(len(probe_batch.words))
        return verify(probe_batch, candidate_batch, config)

    keep_mask, batch_sizes = probes.inside.copy(), []
    monkeypatch.setattr(excerpts, "_verified", verify_spy)
    assert list(
        excerpts.find_matches(probes, candidates, earlier_counts, keep_mask, config)
    )
    assert (keep_mask == expected).all() and expected.any()
    assert sum(batch_sizes) < share * earlier_counts.sum()


def test_known_examples_and_edge_cases(spark):
    passage = words(1, 120)
    long_text = prose(2, 150_000)
    edited = [*passage[:30], "changed", *passage[31:90], "inserted", *passage[90:]]
    full_text = " ".join(passage)
    excerpt = " ".join(passage[10:60])
    unchanged = [
        (1, f"First {full_text} last."),
        (6, f"{prose(6, 20)} {' '.join(passage[:49])} {prose(7, 20)}"),
        (7, f"{prose(8, 60)} {prose(8, 60)}"),
        (8, None),
        (9, ""),
        (10, long_text),
        (10, long_text),
        (12, "la " * 20_000),
        (None, full_text),
    ]
    cases = [
        (2, f"Før 😀\n{excerpt.upper()}\n\netter", "Før 😀\netter"),
        (2, f"Før 😀\n{excerpt.upper()}\n\netter", "Før 😀\netter"),
        (2, prose(3, 70), prose(3, 70)),
        (3, f"Before {' '.join(edited)} after", "Before after"),
        (4, f"Kept.\n{full_text} ", "Kept."),
        (5, f" {full_text}\n", ""),
        (11, f"{long_text} tail", "tail"),
        (13, "la " * 70 + "end", "end"),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, unchanged + [row[:2] for row in cases])
    )
    result = collect_dicts(remove_repeated_passages(docs_df))
    expected = unchanged + [
        (doc_id, remaining_text) for doc_id, _, remaining_text in cases
    ]
    assert count_id_text_pairs(result) == Counter(expected)
    removed = {row["doc_id"]: row["removed"] for row in result}
    assert removed[4] == [{"start": 6, "end": len(full_text) + 7, "source_id": 1}]
    multibyte_text_spans = next(
        row["removed"] for row in result if row["text"] == cases[0][2]
    )
    assert multibyte_text_spans == [
        {"start": 6, "end": len(excerpt) + 8, "source_id": 1}
    ]
    assert removed[1] == removed[8] == removed[None] == []
    assert all(map(keeps_clashing_columns, result))


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(make_texts_df(spark, []))) == []
