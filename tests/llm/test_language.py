"""Test language identification accuracy on held-out data, and profiles against a reference."""

import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotgrid.llm import queries
from spotgrid.llm.arrays import splitmix64
from spotgrid.llm.language import (
    LanguageProfiles,
    argmax_with_tolerance,
    filter_by_language,
    fit_language_profiles,
)
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.llm.corpora import (
    keeps_clashing_columns,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

LATIN, GREEK = "aeklmn", "αβγδεζ"


def make_labelled_df(spark, texts):
    return create_small_df(spark, "lang string, text string", texts)


def run_language_id(spark, profiles, texts: list) -> list[tuple]:
    docs_df = make_texts_df(spark, enumerate(texts))
    predictions_df = docs_df.select(
        "doc_id", profiles.identify(F.col("text")).alias("found")
    )
    return [row[1:] for row in rows(predictions_df, "doc_id", "found.*")]


@cache
def trigram_vector(trigram: tuple[str, ...], dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        hashed = splitmix64(
            ord(letter) * (dimensions // 64) + np.arange(dimensions // 64)
        )
        return 1 - 2 * np.unpackbits(hashed.view(np.uint8)).astype(np.int8)

    first, second, third = map(encode_letter, trigram)
    return np.roll(first, 128) * np.roll(second, 64) * third


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = Counter(zip(letters, letters[1:], letters[2:]))
    vectors = np.array([trigram_vector(trigram, dimensions) for trigram in counts])
    return np.einsum("i,ij->j", list(counts.values()), vectors.reshape(-1, dimensions))


def test_query_matches_reference(spark, small_data):
    docs = rows(
        queries.read_input(spark, small_data, "documents"), "doc_id", "lang", "text"
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _, _ in docs
    }
    doc_profiles = {doc_id: reference_profile(text, 2048) for doc_id, _, text in docs}
    prototypes, expected = defaultdict(int), []
    for doc_id, language, _ in docs:
        if not held_out[doc_id]:
            prototypes[language] += doc_profiles[doc_id]
    for doc_id, profile in doc_profiles.items():
        cosines = {
            language: profile
            @ prototype
            / np.linalg.norm(profile)
            / np.linalg.norm(prototype)
            for language, prototype in prototypes.items()
        }
        best = max(sorted(cosines), key=cosines.get)
        expected.append(
            (doc_id, held_out[doc_id], best, pytest.approx(max(cosines[best], 0)))
        )
    assert (
        len(prototypes) > 1 and rows(queries.language_id(spark, small_data)) == expected
    )


def test_tie_breaking_ignores_floating_point_error(spark):
    assert argmax_with_tolerance(np.array([0.1, 0.3, np.nextafter(0.3, 1)])) == 1
    assert argmax_with_tolerance(np.array([0.1, 0.3, 0.300001])) == 2
    parallel_vectors = np.outer(
        np.sqrt(np.arange(1, 27)), reference_profile(prose(1, 500), 256)
    )
    profiles = LanguageProfiles(tuple("abcdefghijklmnopqrstuvwxyz"), parallel_vectors)
    predictions = run_language_id(
        spark, profiles, [prose(seed, 30) for seed in range(20)]
    )
    assert {language for language, _ in predictions} == {"a"}


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs_df = queries.read_input(spark, medium_data, "documents")
    predictions = collect_dicts(
        queries.language_id(spark, medium_data).join(docs_df, "doc_id")
    )
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        len(predictions) == docs_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in held_out]) >= 0.97
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_profiles_sum_trigram_vectors_and_score_is_cosine_similarity(spark):
    texts = ["Aa, ab! " * 300, "12 été", prose(1, 400)]
    profiles = fit_language_profiles(
        make_labelled_df(spark, [("x", text) for text in texts]), dimensions=256
    )
    prototype = sum(reference_profile(text, 256) for text in texts)
    assert profiles.prototypes.tolist() == [prototype.tolist()]
    doc_profile = reference_profile("ab ÉTÉ", 256)
    cosine = (
        doc_profile
        @ prototype
        / np.linalg.norm(doc_profile)
        / np.linalg.norm(prototype)
    )
    assert run_language_id(spark, profiles, ["ab ÉTÉ"]) == [
        ("x", pytest.approx(cosine))
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    latin = prose(1, 500, LATIN)
    texts = [("la", latin), ("twin", latin), ("el", prose(2, 500, GREEK))]
    edge_cases = [(None, prose(3, 500, "xyz")), ("none", None), ("digits", "123")]
    return fit_language_profiles(
        with_conflicting_columns(make_labelled_df(spark, texts + edge_cases))
    )


def test_handles_edge_case_texts(spark, profiles):
    assert profiles.languages == ("el", "la", "twin")
    without_letters = [None, "", "12 + 3 ²", "\u0301\u0301"]
    short_and_long = [prose(4, 9, LATIN), prose(5, 200_000, GREEK)]
    predictions = run_language_id(spark, profiles, without_letters + short_and_long)
    assert predictions[:4] == [("und", 0.0)] * 4
    assert [language for language, _ in predictions[4:]] == ["la", "el"]


def test_filter_drops_documents_with_no_matching_language(spark, profiles):
    accepted = [
        (1, prose(6, 8, LATIN)),
        (1, prose(6, 8, LATIN)),
        (None, prose(7, 40, GREEK)),
    ]
    rejected = [(2, None), (3, "404"), (4, prose(8, 40, "бвгджз"))]
    docs_df = with_conflicting_columns(make_texts_df(spark, accepted + rejected))
    actual = collect_dicts(filter_by_language(docs_df, profiles))
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == accepted
    assert all(map(keeps_clashing_columns, actual))
    assert rows(filter_by_language(docs_df, profiles, languages=["el"]), "doc_id") == [
        (None,)
    ]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    assert run_language_id(
        spark, fit_language_profiles(make_labelled_df(spark, [])), ["words"]
    ) == [("und", 0.0)]
    assert run_language_id(spark, profiles, []) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(
            make_labelled_df(spark, [("a", "one"), ("b", "two")]), max_languages=1
        )
