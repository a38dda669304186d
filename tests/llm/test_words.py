"""Tests for vectorized tokenization and word hashing against a regex reference."""

import random
import re

import pyarrow as pa
import pytest

from spotgrid.llm.words import alphanumeric_words, spaced_words


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [*"aA1é\0_, \n\v\xa0😀", "abcdefgh", "hgfedcba"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)
    ]
    return [None, "", "x" * 100_000, "x" * 100_001, *random_texts]


@pytest.mark.parametrize(
    ("split", "pattern", "units"),
    [
        (spaced_words, rb"[^\x20\x09-\x0D]+", str.encode),
        (alphanumeric_words, r"[^\W_]+", str),
    ],
)
def test_spans_match_regex_and_hashes_uniquely_identify_words(split, pattern, units):
    texts = generate_edge_case_texts()
    matches_by_text = [
        list(re.finditer(pattern, units(text or "").lower())) for text in texts
    ]
    words = split(pa.array(texts))
    assert words.sizes.tolist() == list(map(len, matches_by_text))
    all_matches = [match for matches in matches_by_text for match in matches]
    assert list(zip(words.starts, words.ends)) == [
        match.span() for match in all_matches
    ]
    tokens = [match[0] for match in all_matches]
    hashes = words.hashes.tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
    assert split(pa.array(texts[-9:])).hashes.tolist() == hashes[words.offsets[-10] :]


@pytest.mark.parametrize("split", [spaced_words, alphanumeric_words])
def test_texts_without_words(split):
    assert split(pa.array([None, " "], pa.string())).sizes.tolist() == [0, 0]
