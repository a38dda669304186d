"""Benchmark leaks against plain searches, and the search's parts against their definitions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from spotgrid.llm import queries
from spotgrid.llm.arrays import splitmix64
from spotgrid.llm.decontamination import (
    Contamination,
    HammingIndex,
    LeakSearch,
    SlidingSimHash,
    find_benchmark_leaks,
    drop_contaminated,
)
from spotgrid.llm.words import shingles
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.llm.corpora import (
    count_id_text_pairs,
    keeps_clashing_columns,
    prose,
    make_texts_df,
    with_conflicting_columns,
    words,
)


def benchmark(spark, items):
    return create_small_df(spark, "item_id long, text string", items)


def collect_leaked_items(frame) -> list[tuple]:
    found = [
        (row["doc_id"], [leak["item_id"] for leak in row["leaks"]])
        for row in collect_dicts(frame)
    ]
    return sorted(found, key=str)


@pytest.mark.parametrize("size", [2, 9, 255, 700])
def test_a_window_has_the_bits_of_most_of_its_word_pairs(size):
    hashes = np.random.default_rng(size).integers(2**64, size=1500, dtype=np.uint64)
    hashes[600:1400] = 7
    prints = SlidingSimHash(hashes, size).fingerprints(size)
    assert len(prints) == 1501 - size
    for start in (0, 601, 1500 - size):
        pairs = shingles(hashes[start : start + size], 2)
        ones = [int((pairs >> bit & 1).sum()) for bit in range(64)]
        assert prints[start] == sum(
            1 << bit for bit in range(64) if 2 * ones[bit] > len(pairs)
        )


def test_long_windows_are_not_alike_for_sharing_frequent_words():
    hashes = splitmix64(np.random.default_rng(1).zipf(1.1, 60_000))
    prints = SlidingSimHash(hashes, 600).fingerprints(600)[::600]
    distances = np.bitwise_count(prints[:, None] ^ prints)
    assert (distances <= LeakSearch().radius).sum() == len(prints)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_the_index_finds_every_fingerprint_within_the_radius(radius):
    chance = np.random.default_rng(radius)
    known = chance.integers(2**64, size=50, dtype=np.uint64)
    flips = np.packbits(chance.random((2000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    asked = chance.choice(known, 2000) ^ flips
    found = {
        pair for some in HammingIndex(known, radius).near(asked) for pair in zip(*some)
    }
    assert found == set(
        zip(*np.nonzero(np.bitwise_count(asked[:, None] ^ known) <= radius))
    )


def test_windows_are_about_the_size_of_their_items():
    lengths = np.arange(5, 2000)
    sizes = LeakSearch().window_sizes(lengths)
    assert (sizes <= lengths).all() and (lengths <= 1.1 * sizes).all()
    assert (LeakSearch(size_step=1).window_sizes(lengths) == lengths).all()


def test_the_query_finds_the_items_that_a_text_search_finds(spark, medium_data):
    def normalised(table: str) -> list[tuple]:
        found = rows(queries.read_input(spark, medium_data, table))
        return [
            (row[0], re.sub(r"[\W_]+", " ", f" {row[1].lower()} ")) for row in found
        ]

    items = normalised("benchmark")
    docs = normalised("documents")
    wanted = [
        (doc, [number for number, item in items if item in text]) for doc, text in docs
    ]
    assert any(found for _, found in wanted)
    assert collect_leaked_items(queries.decontamination(spark, medium_data)) == sorted(
        wanted, key=str
    )


def brute_force_leaks(docs: dict, items: dict) -> dict[tuple, float]:
    """The best similarity, by document and item, of any stretch of the item's length."""

    def counted(sequence: list[str]) -> Counter:
        return Counter(zip(*(sequence[skipped:] for skipped in range(5))))

    def weight(counts: Counter, weights: dict) -> float:
        heaviest = max(weights.values())
        return sum(
            weights.get(shingle, heaviest) * count for shingle, count in counts.items()
        )

    holders = Counter(one for item in items.values() for one in counted(item))
    found = {}
    held = {number: set(counted(doc)) for number, doc in docs.items()}
    for item_id, item in items.items():
        own = counted(item)
        weights = {shingle: 1 / (1 + math.log(holders[shingle])) for shingle in own}
        for number in docs:
            # No window has more of an item than its whole document does.
            in_document = Counter(
                {shingle: own[shingle] for shingle in held[number] & own.keys()}
            )
            if weight(in_document, weights) < weight(own, weights) / 2:
                continue
            starts = range(1 - len(item), len(docs[number]))
            windows = (
                counted(docs[number][max(at, 0) : at + len(item)]) for at in starts
            )
            best = max(
                weight(own & one, weights) / weight(own | one, weights)
                for one in windows
            )
            if best >= 0.8:
                found[number, item_id] = best
    return found


def test_the_query_finds_edited_items_as_a_scan_of_all_windows_does(spark, tmp_path):
    chance = random.Random(1)
    template = words(999, 8)
    docs = {}
    items = {
        n: template[: 8 * (n % 2)] + words(n, chance.randint(15, 90)) for n in range(60)
    }
    for number in range(240):
        leak = list(items[number % 60])
        for _ in range(chance.randint(1, 2)):
            at = chance.choice([0, len(leak) - 1, chance.randrange(len(leak))])
            leak[at : at + 1] = chance.choice([[], ["changed"], ["added", leak[at]]])
        docs[number] = (
            words(2000 + number, chance.randint(0, 20)) + leak + words(3000 + number, 9)
        )
    texts = make_texts_df(
        spark, [(number, " ".join(doc)) for number, doc in docs.items()]
    )
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    questions = benchmark(
        spark, [(number, " ".join(item)) for number, item in items.items()]
    )
    questions.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = collect_dicts(queries.decontamination(spark, str(tmp_path)))
    found = {
        (row["doc_id"], leak["item_id"]): leak
        for row in result
        for leak in row["leaks"]
    }
    wanted = brute_force_leaks(docs, items)
    assert 100 < len(wanted) < len(docs) and set(found) <= set(wanted)
    assert all(
        0.8 <= leak["similarity"] <= wanted[pair] + 1e-9 for pair, leak in found.items()
    )
    assert len(found) >= 0.9 * len(wanted)


@pytest.mark.parametrize("block_words", [500_000, 200])
def test_hand_worked_leaks(spark, block_words):
    short, long = prose(1, 14), words(2, 300)
    template = prose(3, 40)
    items = [(1, short), (1, short), (2, " ".join(long)), (3, "Yes"), (4, None)]
    items += [(None, prose(4, 9))]
    items += [
        (10 + number, f"{template} {prose(20 + number, 4)}") for number in range(8)
    ]
    edited = " ".join([*long[:100], "changed", *long[101:]])
    docs = [
        (1, f'Æ {{"q":"{short.upper().replace(" ", ", ")}"}} {short}'),
        (2, f"{prose(5, 50)} {edited} {prose(6, 50)}"),
        (3, " ".join(long[:150])),
        (4, f"Yes {template} {prose(7, 30)}"),
        (5, f"{template} {prose(21, 4)}"),
        (6, prose(4, 9)),
    ]
    tables = make_texts_df(spark, docs), benchmark(spark, items)
    found = collect_dicts(find_benchmark_leaks(*tables, block_words=block_words))
    leaks = {
        row["doc_id"]: [tuple(leak.values()) for leak in row["leaks"]] for row in found
    }
    start = len(prose(5, 50)) + 1
    assert leaks == {
        1: [(1, 8, 8 + len(short) + 13, 1.0)],
        2: [(2, start, start + len(edited), 291 / 301)],
        3: [],
        4: [(3, 0, 3, 1.0)],
        5: [(11, 0, len(docs[4][1]), 1.0)],
        6: [(None, 0, len(docs[5][1]), 1.0)],
    }


def test_items_shorter_than_a_shingle_are_found_verbatim(spark):
    items = [(1, "one two three four"), (2, "red fox"), (3, "Zebra"), (4, "?!")]
    docs = [
        (1, "So: One, two three FOUR."),
        (2, "one two three red"),
        (3, "fox, red zebras"),
    ]
    docs += [(4, "zebra"), (5, "a red fox and a zebra"), (6, "?!")]
    found = find_benchmark_leaks(
        make_texts_df(spark, docs).coalesce(1), benchmark(spark, items)
    )
    assert collect_leaked_items(found) == [
        (1, [1]),
        (2, []),
        (3, []),
        (4, [3]),
        (5, [2, 3]),
        (6, []),
    ]


def test_short_items_are_reported_and_drop_documents_only_on_request(spark):
    docs = [(1, "in here"), (1, "in here"), (2, f"in {prose(1, 20)}"), (3, "clean")]
    items = [(1, "In"), (2, prose(1, 20)), (3, prose(2, 20)), (4, None)]
    found = Contamination(make_texts_df(spark, docs), benchmark(spark, items))
    assert rows(found.by_item()) == [
        (1, 1, True, 2),
        (2, 20, False, 1),
        (3, 20, False, 0),
    ]
    assert collect_leaked_items(found.by_document()) == [
        (1, [1]),
        (1, [1]),
        (2, [1, 2]),
        (3, []),
    ]
    assert rows(found.clean(), "doc_id") == [(1,), (1,), (3,)]
    assert rows(found.clean(drop_for_short_items=True), "doc_id") == [(3,)]


def test_one_block_of_the_benchmark_is_broadcast_at_a_time(spark, monkeypatch):
    def noting(method):
        return lambda *arguments: (calls.append(method.__name__), method(*arguments))[1]

    calls = []
    items = [(number, prose(number, 20)) for number in range(3)]
    monkeypatch.setattr(SparkContext, "broadcast", noting(SparkContext.broadcast))
    monkeypatch.setattr(Broadcast, "destroy", noting(Broadcast.destroy))
    found = find_benchmark_leaks(
        make_texts_df(spark, items), benchmark(spark, items), block_words=20
    )
    assert calls == ["broadcast", "destroy"] * 3
    assert collect_leaked_items(found) == [(0, [0]), (1, [1]), (2, [2])]


def test_odd_rows(spark):
    item = prose(1, 20)
    clean = [(1, None), (2, ""), (3, prose(2, 30)), (3, prose(2, 30)), (None, "?!")]
    leaking = [
        (3, item),
        (4, item),
        (4, item),
        (None, item),
        (5, f"{prose(3, 200_000)} {item}"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, clean + leaking))
    items = with_conflicting_columns(benchmark(spark, [(7, item)]))
    wanted = [(row[0], []) for row in clean] + [(row[0], [7]) for row in leaking]
    assert collect_leaked_items(find_benchmark_leaks(docs, items)) == sorted(
        wanted, key=str
    )
    kept = collect_dicts(drop_contaminated(docs, items))
    assert count_id_text_pairs(kept) == Counter(clean)
    assert all(
        list(row) == docs.columns and keeps_clashing_columns(row) for row in kept
    )


def test_empty_tables(spark):
    some = [(1, prose(1, 20))]
    assert rows(
        find_benchmark_leaks(make_texts_df(spark, some), benchmark(spark, []))
    ) == [(1, [])]
    assert (
        rows(find_benchmark_leaks(make_texts_df(spark, []), benchmark(spark, some)))
        == []
    )
