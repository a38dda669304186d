"""Test source mixing: hand-computed rates, Poisson sampling and output source proportions."""

import math
from collections import Counter
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from spotgrid.llm import queries
from spotgrid.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.llm.corpora import keeps_clashing_columns, with_conflicting_columns


def make_corpus_df(spark, docs):
    return create_small_df(spark, "doc_id long, source string, text string", docs)


def make_sampling_rates_df(spark, rates: dict):
    return create_small_df(spark, "source string, rate double", rates.items())


def reference_poisson_quantile(probability: float, mean: float) -> int:
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(10**6)
    )
    return next(
        count for count, cdf in enumerate(accumulate(pmf)) if cdf >= probability
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.93, 0.9999)
        for mean in (1e-4, 0.7, 6.0, 5000.0)
    ]
    df = create_small_df(spark, "level double, mean double", cases)
    actual = rows(
        df.select("*", poisson_quantile(F.col("level"), F.col("mean")).alias("count"))
    )
    assert actual == [(*case, reference_poisson_quantile(*case)) for case in cases]


def test_rates_allocate_budget_by_source_weight(spark):
    texts = {"a": "x" * 64, None: "x" * 16, "b": "xxxx", "mute": None}
    docs_df = make_corpus_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts.items())]
    )
    weights = {"a": 1, None: 3, "mute": 5, "absent": 5}
    assert rows(compute_repetition_rates(docs_df, weights, budget=128)) == [
        (None, 16, 0.75, 6.0),
        ("a", 64, 0.25, 0.5),
        ("b", 4, 0.0, 0.0),
        ("mute", 0, 0.0, 0.0),
    ]
    temperature_rates = dict(rows(compute_repetition_rates(docs_df), "source", "rate"))
    assert temperature_rates == pytest.approx({None: 1.5, "a": 0.75, "b": 3, "mute": 0})


def test_mix_matches_target_proportions_and_shuffles_deterministically(spark):
    docs_df = make_corpus_df(
        spark, [(n, "small" if n % 10 == 0 else "large", "text") for n in range(10_000)]
    )
    rates_df = compute_repetition_rates(docs_df, {"small": 1, "large": 1})
    mixed = collect_dicts(mix_sources(docs_df, rates_df))
    for sample in (mixed, mixed[:2000]):
        assert (
            0.47 < sum(row["source"] == "small" for row in sample) / len(sample) < 0.53
        )
    assert len(mixed) == pytest.approx(10_000, rel=0.04)
    assert [row["shuffle_key"] for row in mixed] == sorted(
        row["shuffle_key"] for row in mixed
    )
    counts = Counter(row["doc_id"] for row in mixed)
    assert {(row["doc_id"], row["copy"]) for row in mixed} == {
        (doc_id, copy) for doc_id, count in counts.items() for copy in range(count)
    }
    assert collect_dicts(mix_sources(docs_df.repartition(7), rates_df)) == mixed
    assert collect_dicts(mix_sources(docs_df, rates_df, seed=1)) != mixed


def test_handles_edge_case_rows(spark):
    docs = [(None, None, "x"), (1, "a", None), (2, "a", "y"), (2, "a", "y")]
    docs += [(3, "b", ""), (4, "c", "z"), (5, "a", "long " * 200_000)]
    docs = with_conflicting_columns(make_corpus_df(spark, docs))
    rates_df = make_sampling_rates_df(spark, {None: 20.0, "a": 20.0, "b": 4000.0})
    mixed = collect_dicts(
        mix_sources(docs.withColumn("copy", F.lit("replaced")), rates_df)
    )
    counts = Counter(row["doc_id"] for row in mixed)
    assert set(counts) == {None, 1, 2, 3, 5} and counts[2] % 2 == 0
    assert counts[3] == pytest.approx(4000, rel=0.1)
    assert sorted(row["copy"] for row in mixed if row["doc_id"] == 3) == list(
        range(counts[3])
    )
    assert list(mixed[0]) == [*docs.columns, "copy", "shuffle_key"]
    assert all(map(keeps_clashing_columns, mixed))


def test_corpus_without_text_produces_empty_mix(spark):
    for docs_df in (make_corpus_df(spark, []), make_corpus_df(spark, [(1, "a", None)])):
        assert rows(mix_sources(docs_df, compute_repetition_rates(docs_df))) == []


def test_query_approximately_preserves_corpus_size(spark, medium_data):
    n_chars = (
        queries.read_input(spark, medium_data, "documents")
        .agg(F.sum("n_chars"))
        .first()[0]
    )
    mixed_df = queries.source_mixing(spark, medium_data)
    assert mixed_df.agg(F.sum("n_chars")).first()[0] == pytest.approx(n_chars, rel=0.15)


def reference_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer, seeding each hash with the previous."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def test_query_matches_reference_sampling(spark, medium_data):
    docs = collect_dicts(queries.read_input(spark, medium_data, "documents"))
    sizes, expected = Counter(), []
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"])
    scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
    for doc in docs:
        doc_hash = reference_xxhash64(
            bytes(4), doc["doc_id"].to_bytes(8, "little"), doc["text"].encode()
        )
        for copy in range(
            reference_poisson_quantile(
                doc_hash / 2**64, scale / math.sqrt(sizes[doc["source"]])
            )
        ):
            key = reference_xxhash64(
                doc_hash.to_bytes(8, "little"), copy.to_bytes(8, "little")
            )
            expected.append(
                doc | {"copy": copy, "shuffle_key": (key + 2**63) % 2**64 - 2**63}
            )
    expected.sort(key=lambda row: row["shuffle_key"])
    assert collect_dicts(queries.source_mixing(spark, medium_data)) == expected
