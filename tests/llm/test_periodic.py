"""Tests for periodic run detection and its indexes against brute-force implementations."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from spotgrid.llm import periodic, queries
from spotgrid.llm.periodic import RunSearchConfig, collapse_periodic_runs, find_runs
from spotgrid.llm.suffixes import SuffixArray, WaveletTree
from spotgrid.llm.words import encode_words
from tests.building import collect_dicts, rows
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    keeps_clashing_columns,
    prose,
    make_texts_df,
    with_conflicting_columns,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], config: RunSearchConfig = RunSearchConfig()
) -> list[tuple]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends + period - starts
        is_long = lengths >= max(config.min_words, config.min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def remove_repeated_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + rng.choices(
        "abc", k=rng.randint(0, 2)
    )
    start = rng.randrange(len(unit))
    length = int(len(unit) * rng.uniform(2.8, 5))
    return (unit * 6)[start : start + length] + rng.choices("abc", k=rng.randint(0, 2))


def assert_finds_all_runs(texts: list[list[str]], config: RunSearchConfig) -> None:
    expected = [
        (n, *run)
        for n, words in enumerate(texts)
        for run in reference_runs(words, config)
    ]
    actual = find_runs(encode_words(pa.array(map(" ".join, texts))), config)
    assert expected and list(map(tuple, actual.T.tolist())) == expected


@pytest.mark.parametrize("letters", [1, 2, 50])
def test_suffix_array_sorts_suffixes(letters):
    symbols = [*random.Random(letters).choices(range(1, letters + 1), k=300), 0]
    order = SuffixArray(np.array(symbols)).order
    assert order.tolist() == sorted(range(301), key=lambda start: symbols[start:])


@pytest.mark.parametrize("size", [1, 8, 13])
def test_wavelet_tree_range_successor_matches_brute_force(size):
    values = np.random.default_rng(size).permutation(size)
    cases = [
        case
        for case in product(range(size + 2), repeat=3)
        if case[0] <= case[1] <= size
    ]
    expected = [
        min([size, *(v for v in values[low:high] if v >= target)])
        for low, high, target in cases
    ]
    assert WaveletTree(values).successor(*np.array(cases).T).tolist() == expected


@pytest.mark.parametrize("min_words", [1, 6, 12])
def test_finds_all_runs_in_short_texts_with_two_word_vocabulary(min_words):
    assert_finds_all_runs(
        list(map(list, product("ab", repeat=12))), RunSearchConfig(min_words)
    )


@pytest.mark.parametrize(
    "search", [RunSearchConfig(), RunSearchConfig(3), RunSearchConfig(47, 4)]
)
def test_finds_all_runs_in_nested_repeats(search):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [generate_nested_repeats(rng, 1 + i % 4) for i in range(400)]
    assert_finds_all_runs([*texts, list(fibonacci[-1])], search)


def test_finds_minimum_length_runs_at_any_block_offset():
    """All but one word of each repeating unit are identical, so its blocks also repeat."""
    texts = []
    for period, offset in product(range(1, 36), range(9)):
        for marker_pos in {0, period // 2, period - 1}:
            unit = ["b" if pos == marker_pos else "a" for pos in range(period)]
            texts.append(
                [*"stuvwxyz"[:offset], *(unit * 24)[: max(24, 3 * period) - offset % 2]]
            )
    assert_finds_all_runs(texts, RunSearchConfig())


def test_single_repeated_word_generates_few_candidates():
    starts, _ = periodic._find_candidates(
        SuffixArray(np.append(np.ones(100_000, int), 0)), 3
    )
    assert len(starts) < 40_000


def test_collapsed_sample_documents_match_reference(spark, medium_data):
    docs_df = queries.read_input(spark, medium_data, "documents")
    result_df = collapse_periodic_runs(docs_df).filter("size(runs) > 0")
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    actual = {
        row["doc_id"]: (
            [tuple(run.values()) for run in row["runs"]],
            split(row["text"]),
        )
        for row in collect_dicts(result_df)
    }
    texts = ((doc_id, split(text)) for doc_id, text in rows(docs_df, "doc_id", "text"))
    expected = {
        doc_id: (runs, remove_repeated_words(words, runs))
        for doc_id, words in texts
        if (runs := reference_runs(words))
    }
    assert expected and actual == expected


def test_known_examples_and_edge_cases(spark):
    line, long_text = prose(1, 30), prose(2, 60_000)
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (3, " \n", " \n", []),
        (4, "la " * 23, "la " * 23, []),
        (5, "la La " * 12, "la La ", [(0, 24, 2)]),
        (5, "la La " * 12, "la La ", [(0, 24, 2)]),
        (None, "Ø\t😀\n" + "j\xa0a\x0b" * 24 + "z", "Ø\t😀\nj\xa0a\x0bz", [(2, 24, 1)]),
        (6, f"{line}\n{line}\n{line}\nend", f"{line}\nend", [(0, 90, 30)]),
        (7, "a " * 23 + "a b " * 12, "a b ", [(0, 24, 1), (23, 24, 2)]),
        (
            8,
            ("x " * 24 + "y ") * 3,
            "x y ",
            [(0, 24, 1), (0, 75, 25), (25, 24, 1), (50, 24, 1)],
        ),
        (9, " ".join([long_text] * 4), long_text, [(0, 240_000, 60_000)]),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [case[:2] for case in cases])
    )
    result = collect_dicts(
        collapse_periodic_runs(docs_df.selectExpr("*", "1 AS found", "2 AS runs"))
    )
    actual = [
        (r["doc_id"], r["text"], [tuple(run.values()) for run in r["runs"]])
        for r in result
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *rest) for doc_id, _, *rest in cases), key=str
    )
    assert all(keeps_clashing_columns(row) and row["found"] == 1 for row in result)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(collapse_periodic_runs(make_texts_df(spark, []))) == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="min_repeats"):
        RunSearchConfig(min_repeats=2)
