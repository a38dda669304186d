"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spotgrid.llm import queries
from spotgrid.llm.frames import staged
from spotgrid.llm.linking import build_spanning_stars
from spotgrid.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    cluster_by_simhash,
)
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    keeps_clashing_columns,
    prose,
    reference_connected_components,
    make_texts_df,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_within_hamming_distance(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def test_query_matches_pairwise_comparison(spark, small_data):
    docs = rows(queries.read_input(spark, small_data, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b], 4)
    ]
    components = reference_connected_components(fingerprints, edges)
    assert edges
    assert rows(queries.simhash_dedup(spark, small_data)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 99), (1, 99), (4, 7), (4, 99), (7, 99)]
)
def test_connected_components_match_pairwise_comparison(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = set()
    for cluster_size in [150] + [3] * 100:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_small_df(
        spark, "node long", [(value,) for value in fingerprints]
    )
    actual_edges = rows(
        link_similar_fingerprints(fingerprints_df, distance, block_size)
    )
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_spanning_stars_emit_one_edge_per_non_root_node():
    stars = build_spanning_stars(
        np.array(list(combinations(range(5, 200), 2))).T, np.array([[1], [2]])
    )
    assert stars.T.tolist() == [[2, 1], *([node, 5] for node in range(6, 200))]


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two\x0bWORDS"),
    (5, "two words"),
    (6, "É\u00a0nul\x00 x"),
    (7, prose(7, 70_000)),
    (8, prose(7, 70_000) + " and more"),
    (9, prose(9, 30)),
    (9, prose(9, 30)),
    (9, prose(10, 30)),
    (None, "two  words"),
    (None, prose(11, 30)),
    (None, prose(11, 30).upper()),
]


def test_assigns_fingerprints_and_clusters_to_edge_case_rows(spark):
    actual = rows(
        cluster_by_simhash(
            with_conflicting_columns(make_texts_df(spark, EDGE_CASE_TEXTS))
        )
    )
    component_ids = [1, 1, 1, 4, 4, 6, 7, 7, 9, 9, 9, 4, None, None]
    expected = [
        (row[0], reference_fingerprint(row[1]), component_id)
        for row, component_id in zip(EDGE_CASE_TEXTS, component_ids)
    ]
    assert sorted(((a, b % 2**64, c) for a, b, c in actual), key=str) == sorted(
        expected, key=str
    )


def test_dedup_keeps_one_row_per_cluster_and_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = staged(with_conflicting_columns(make_texts_df(session, EDGE_CASE_TEXTS)))
    deduped_df = drop_near_duplicates(docs_df)
    plan_nodes = get_physical_plan(deduped_df, "formatted").split("\n\n")[1:]
    assert sum(") Exchange" in node and "text#" in node for node in plan_nodes) == 1
    actual = collect_dicts(deduped_df)
    assert sorted((row["doc_id"] for row in actual), key=str) == [
        1,
        4,
        6,
        7,
        9,
        9,
        None,
    ]
    assert all(
        list(row) == docs_df.columns and keeps_clashing_columns(row) for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_by_simhash(make_texts_df(spark, []))) == []


def test_staged_fingerprints_are_deleted_before_result_is_read(spark, storage):
    texts = [
        (1, "a b c d e"),
        (2, "A b c d e"),
        (3, "quite another text than those two"),
    ]
    deduped_df = drop_near_duplicates(
        create_small_df(spark, "doc_id long, text string", texts)
    )
    remaining_paths = set(storage.glob("spotgrid-*"))
    assert [spark.read.parquet(str(path)).columns for path in remaining_paths] == [
        ["key"]
    ]
    assert rows(deduped_df, "doc_id") == [(1,), (3,)]


def test_similarity_search_and_dedup_do_not_broadcast(spark):
    fingerprints_df = staged(spark.range(50).selectExpr("xxhash64(id) AS node"))
    assert "Broadcast" not in get_physical_plan(
        link_similar_fingerprints(fingerprints_df)
    )
    deduped_df = drop_near_duplicates(
        make_texts_df(spark, [(1, "a b c d"), (2, "A b c d")])
    )
    assert "Broadcast" not in get_physical_plan(deduped_df)


def test_clustering_does_not_broadcast(spark):
    clusters_df = cluster_by_simhash(
        make_texts_df(spark, [(1, "a b c d"), (2, "A b c d")])
    )
    assert "Broadcast" not in get_physical_plan(clusters_df)
    assert rows(clusters_df, "doc_id", "component_id") == [(1, 1), (2, 1)]
