"""Test token alignment against a reference that encodes whole texts and compares token bytes."""

import base64
import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from spotgrid.llm import queries, tokenization
from spotgrid.llm.alignment import (
    align_tokens,
    count_links,
    find_terminal_tokens,
    with_link_support,
)
from spotgrid.llm.tokenization import load_tokenizer, tokenize_batches
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    keeps_clashing_columns,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x85\xa0\u2028\u180e\u3000\u0301'.7éя日😀",
    "'s",
    "the",
    "<s>",
    "</s>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    " a  b\n c  ",
    "x▁y",
    "<|endoftext|> <unk> <0x41>",
    "日本語 😀",
]


class ReferenceTokenizers:
    """Reference that calls Hugging Face tokenizers and SentencePiece directly on whole texts."""

    def __init__(self) -> None:
        a, b = (
            os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in queries.TOKENIZER_FILES
        )
        self.a = tokenizers.Tokenizer.from_file(a)
        self.b = sentencepiece.SentencePieceProcessor(b)
        self.a.encode_special_tokens = True
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self.bytes = {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}

    def encode(self, text: str | None) -> tuple[list, list]:
        """Return a list of (token ID, bytes) pairs for each tokenizer."""
        encoded = self.a.encode(f" {text}", add_special_tokens=False)
        a_bytes = (
            bytes(self.bytes.get(ch, ord(ch)) for ch in token)
            for token in encoded.tokens
        )
        a = list(zip(encoded.ids, a_bytes))
        b = [(token, self._piece(token)) for token in self.b.encode(text or "")]
        decoded = {b"".join(data for _, data in side) for side in (a, b)}
        return (a, b) if text and decoded == {f" {text}".encode()} else ([], [])

    def align(self, text: str | None) -> tuple[list[dict], Counter]:
        sides = self.encode(text)
        byte_to_token = [
            [i for i, (_, data) in enumerate(side) for _ in data] for side in sides
        ]
        links = Counter(
            (sides[0][a][0], sides[1][b][0]) for a, b in set(zip(*byte_to_token))
        )
        a_ends, b_ends = (
            set(accumulate(len(data) for _, data in side)) for side in sides
        )
        groups = []
        for start, end in pairwise([0, *sorted(a_ends & b_ends)]):
            a, b = (
                [token for token, _ in side[indices[start] : indices[end - 1] + 1]]
                for side, indices in zip(sides, byte_to_token)
            )
            groups.append({"start": start, "end": end, "a_ids": a, "b_ids": b})
        return groups, links

    def _piece(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()


@pytest.fixture(scope="module")
def plain():
    return ReferenceTokenizers()


@pytest.fixture(scope="module")
def encoders():
    return list(map(load_tokenizer, queries.TOKENIZER_FILES))


def reference_summaries(
    reference: ReferenceTokenizers, docs: list[tuple]
) -> list[tuple]:
    aligned = [reference.align(text) for _, text in docs]
    counts = Counter()
    max_counts = Counter()
    for _, links in aligned:
        counts.update(links)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    summaries = []
    for (doc_id, _), (groups, links) in zip(docs, aligned):
        group_ids = [[group["a_ids"], group["b_ids"]] for group in groups]
        payload = ";".join(
            "|".join(",".join(map(str, ids)) for ids in pair) for pair in group_ids
        )
        n_tokens = (sum(len(pair[side]) for pair in group_ids) for side in (0, 1))
        n_best = sum(
            n for pair, n in links.items() if counts[pair] == max_counts[pair[1]]
        )
        count_sum = sum(n * counts[pair] for pair, n in links.items())
        digest = payload and sha256(payload.encode()).hexdigest()
        summaries.append(
            (doc_id, *n_tokens, len(groups), links.total(), n_best, count_sum, digest)
        )
    return summaries


def test_pointers_converge_to_last_token_of_group():
    a, b = find_terminal_tokens(np.array([2, 3, 6, 9]), np.array([1, 3, 4, 5, 7, 9]))
    assert (a.tolist(), b.tolist()) == ([1, 1, 3, 3], [1, 1, 3, 3, 3, 3])
    interleaved_ends = np.arange(2, 100_001, 2), np.append(
        np.arange(1, 100_000, 2), 100_000
    )
    assert set(np.concatenate(find_terminal_tokens(*interleaved_ends))) == {49_999}


def test_deduplicated_segment_encoding_matches_whole_text_encoding(
    plain, encoders, monkeypatch
):
    monkeypatch.setattr(tokenization, "_BYTES_PER_VOCABULARY", 10_000)
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=1 + i % 12)) for i in range(6000)]
    texts += [*EDGE_CASE_TEXTS, *[None] * 400]
    batches = pa.table({"text": texts}).to_batches(100)
    encoded = [sides for _, sides in tokenize_batches(batches, encoders)]
    for side in (0, 1):
        expected = [[token for token, _ in plain.encode(text)[side]] for text in texts]
        assert [ids for sides in encoded for ids in sides[side].to_pylist()] == expected


def test_aligns_cross_word_tokens(spark, encoders, tmp_path):
    # Synthetic vocabulary: every single byte, plus the merges that produce "a b".
    vocab = [*(bytes([byte]) for byte in range(256)), b"a ", b"a b"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for rank, token in enumerate(vocab)
    )
    (tmp_path / "phrases.tiktoken").write_bytes(b"".join(lines))
    tokenizer = tokenization.TiktokenTokenizer(
        str(tmp_path / "phrases.tiktoken"), r"(?s).+"
    )
    docs_df = make_texts_df(spark, [(1, "a b c"), (2, None), (3, "")])
    first, *empty = rows(
        align_tokens(docs_df, tokenizer, encoders[1]), "doc_id", "groups"
    )
    spans = [(group["end"], group["a_ids"], len(group["b_ids"])) for group in first[1]]
    assert spans == [(4, [32, 257], 2), (6, [32, ord("c")], 1)]
    assert empty == [(2, []), (3, [])]
    assert not any(map(tokenization._has_cross_word_tokens, encoders))


def test_tiktoken_rank_file_produces_same_tokens(encoders):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(2000)),
    ]
    pair = encoders[0], load_tokenizer("byte_bpe_50k.tiktoken")
    encoded = [
        sides
        for _, sides in tokenize_batches(pa.table({"text": texts}).to_batches(), pair)
    ]
    a, b = (
        [ids for sides in encoded for ids in sides[side].to_pylist()] for side in (0, 1)
    )
    assert a == b and list(map(bool, a)) == list(map(bool, texts))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "vocabulary.txt"])
def test_rejects_unsupported_tokenizer(name):
    with pytest.raises(ValueError, match=name):
        load_tokenizer(name)


def test_query_matches_reference(spark, small_data, plain):
    docs = rows(queries.read_input(spark, small_data, "documents"), "doc_id", "text")
    result_df = queries.token_alignment(spark, small_data)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert rows(result_df) == reference_summaries(plain, docs)


def test_query_handles_edge_case_texts(spark, tmp_path, plain):
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 20_000), "ab" * 20_000])
    )
    make_texts_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(queries.token_alignment(spark, str(tmp_path)))
    assert actual == reference_summaries(plain, docs)
    assert {actual[doc_id][1:] for doc_id in (0, 1, 5)} == {(0, 0, 0, 0, 0, 0, "")}


def test_aligns_edge_case_rows_without_shuffle(spark, plain, encoders):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Tokenizers disagree"),
        (3, "a "),
        (3, "another"),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, "doc_id long, text string", docs)
    )
    aligned_df = align_tokens(docs_df, *encoders)
    assert "Exchange" not in get_physical_plan(aligned_df)
    for (doc_id, text), row in zip(docs, collect_dicts(aligned_df), strict=True):
        links = {(link["a_id"], link["b_id"]): link["times"] for link in row["links"]}
        assert (row["doc_id"], row["groups"], links) == (doc_id, *plain.align(text))


def test_invalid_utf8_produces_no_tokens(spark, encoders):
    # Synthetic input that is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'6120FF20') AS text")
    assert rows(align_tokens(docs_df, *encoders)) == [(1, 0, 0, [], [])]


@pytest.mark.parametrize("max_broadcast", [0, 1, 100])
def test_link_support_counts_ties_and_duplicates_at_any_broadcast_limit(
    spark, max_broadcast
):
    schema = "row long, links array<struct<a_id: int, b_id: int, times: int>>"
    dup = (1, [(10, 7, 1), (12, 8, 9)])
    aligned_df = create_small_df(
        spark, schema, [dup, dup, (None, [(11, 7, 2), (13, 8, 1)]), (2, [])]
    )
    expected_counts = [
        (10, 7, 2, True),
        (11, 7, 2, True),
        (12, 8, 18, True),
        (13, 8, 1, False),
    ]
    assert rows(count_links(aligned_df)) == expected_counts
    result_df = with_link_support(with_conflicting_columns(aligned_df), max_broadcast)
    expected = [(None, 3, 2, 5), (1, 10, 10, 164), (1, 10, 10, 164), (2, 0, 0, 0)]
    assert rows(result_df, "row", "n_links", "n_best", "count_sum") == expected
    assert all(map(keeps_clashing_columns, collect_dicts(result_df)))


def test_empty_table_has_no_alignments(spark, encoders):
    assert (
        collect_dicts(
            with_link_support(align_tokens(make_texts_df(spark, []), *encoders))
        )
        == []
    )
