"""Test the Katz backoff model against the textbook recursion, evaluated token by token."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spotgrid.llm import frames, katz, queries, statements
from spotgrid.llm.frames import staged
from spotgrid.llm.katz import KatzModel, fit_katz, good_turing_discounts
from tests.building import rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_sql, make_texts_df, with_conflicting_columns, words

START, END, UNKNOWN = " start", " end", " unknown"


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [START, *re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class ReferenceKatzModel:
    def __init__(self, texts: list, order: int, min_count: int) -> None:
        self.order = order
        counts = Counter(
            tuple(seq[end - length : end])
            for seq in map(tokens, texts)
            for end in range(2, len(seq) + 1)
            for length in range(1, min(order, end) + 1)
        )
        discounts = {}
        for length in range(1, order + 1):
            count_of_counts = Counter(
                n for ngram, n in counts.items() if len(ngram) == length
            )
            discounts[length] = good_turing_discounts(count_of_counts, 5)
        self.totals, self.kept = Counter(), {(): {}}
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            if count >= min_count or len(ngram) == 1:
                discount = discounts[len(ngram)][count - 1] if count <= 5 else 1
                self.kept.setdefault(ngram[:-1], {})[ngram[-1]] = discount * count
        self.probability = cache(self._probability)

    def _probability(self, word: str, context: tuple) -> float:
        if context not in self.kept:
            return self.probability(word, context[1:])
        discounted = self.kept[context]
        total = self.totals[context] + (
            sum(discounted.values()) >= self.totals[context]
        )
        if word in discounted:
            return discounted[word] / total
        backoff_mass = 1 - sum(discounted.values()) / total
        if not context:
            return backoff_mass
        alpha = backoff_mass / (
            1 - sum(self.probability(w, context[1:]) for w in discounted)
        )
        return alpha * self.probability(word, context[1:])

    def score(self, text: str | None) -> float:
        seq = tokens(text)
        contexts = (
            tuple(seq[max(i - self.order + 1, 0) : i]) for i in range(1, len(seq))
        )
        return sum(map(math.log10, map(self.probability, seq[1:], contexts)))


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = words(0, 1500)
    weights = [rank**-1.2 for rank in range(1, 1501)]
    lengths = rng.choices(range(41), k=count)
    return [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]


def test_total_discount_equals_singleton_mass():
    freqs = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(freqs, 5)
    assert discounts[0] == pytest.approx((0.6 - 0.27) / 0.73)
    assert sum(
        r * freqs[r] * (1 - d) for r, d in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert (
        good_turing_discounts({2: 7}, 3)
        == good_turing_discounts({1: 7}, 3)
        == [1, 1, 1]
    )


@pytest.mark.parametrize("min_count", [1, 2])
def test_reference_probabilities_sum_to_one_per_context(min_count):
    reference = ReferenceKatzModel(
        [*generate_zipf_texts(1, 300), *["always this"] * 9], 3, min_count
    )
    for context in [*list(reference.kept)[:40], ("always",), ("never", "seen")]:
        total = sum(
            reference.probability(word, context)
            for word in [*reference.kept[()], UNKNOWN]
        )
        assert total == pytest.approx(1, rel=1e-12)


@pytest.mark.parametrize(
    ("order", "min_count", "parts", "broadcast"),
    [(1, 1, 1, 0), (2, 2, 1, 10**6), (3, 1, 3, 50)],
)
def test_scores_match_reference(spark, tmp_path, order, min_count, parts, broadcast):
    train_texts = [*generate_zipf_texts(1, 300), None, "", *["Always this"] * 9]
    edge_cases = [None, "", "ALWAYS\x0cÉ", " ".join(train_texts[:300] * 30)]
    eval_texts = [*train_texts[:20], *generate_zipf_texts(2, 20), *edge_cases]
    docs = [
        *enumerate(eval_texts),
        (0, eval_texts[0]),
        (0, "same id"),
        (None, eval_texts[2]),
    ]
    df = with_conflicting_columns(make_texts_df(spark, enumerate(train_texts)))
    fit_katz(df, order, min_count, parts=parts, folder=str(tmp_path))
    assert len(list(tmp_path.glob("order=*/part=*"))) == order * parts

    df = with_conflicting_columns(make_texts_df(spark, docs))
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        df, max_broadcast_ngrams=broadcast
    )
    actual = sorted(
        rows(scores_df, "doc_id", "n_tokens", "score"), key=lambda row: str(row[:2])
    )
    reference = ReferenceKatzModel(train_texts, order, min_count)
    expected = [
        (doc_id, len(tokens(text)) - 1, pytest.approx(reference.score(text), rel=1e-9))
        for doc_id, text in docs
    ]
    assert actual == sorted(expected, key=lambda row: str(row[:2]))


def test_query_reports_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, small_data
):
    scores_df = staged(queries.lm_scoring(spark, small_data))
    ids = [
        doc_id
        for (doc_id,) in rows(scores_df, "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    expected = run_sql(
        small_data, statements.UNIGRAM_SCORES_SQL, held_out=pa.table({"doc_id": ids})
    )
    assert_same_rows(scores_df.select(expected.column_names), expected)
    doc_ids, base_scores, scores = zip(
        *rows(scores_df.filter("held_out"), "doc_id", "base_score", "score")
    )
    assert list(doc_ids) == ids and sum(base_scores) < sum(scores) < 0


def test_query_scores_include_singleton_bigrams(spark, tmp_path):
    docs = list(enumerate(generate_zipf_texts(1, 200)))
    make_texts_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 7 != 2], 2, 1
    )
    expected = [
        (doc_id, pytest.approx(reference.score(text), rel=1e-9))
        for doc_id, text in docs
    ]
    assert rows(queries.lm_scoring(spark, str(tmp_path)), "doc_id", "score") == expected


def test_deletes_staged_counts_after_writing_each_partition(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    model_dir = tmp_path / "model"
    n_pending = []

    def spy_on_write(df, folder):
        files = scratch_dir.rglob("*.parquet")
        n_pending.append(
            len({f.parent for f in files if "lower" in pq.read_schema(f).names})
        )
        return frames.written(df, folder)

    monkeypatch.setattr(frames, "output_folder", lambda _: str(scratch_dir))
    monkeypatch.setattr(katz, "written", spy_on_write)
    fit_katz(
        make_texts_df(spark, enumerate(generate_zipf_texts(1, 50))),
        parts=3,
        folder=str(model_dir),
    )
    assert n_pending == [3, 2, 1, 0, 0, 0] and not scratch_dir.exists()


def test_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "_FREQUENT", 20)
    docs = list(enumerate(generate_zipf_texts(1, 200)))
    reference = ReferenceKatzModel([text for _, text in docs[:150]], 2, 1)
    scores_df = fit_katz(make_texts_df(spark, docs[:150])).score(
        make_texts_df(spark, docs), passes=1
    )
    expected = [
        (doc_id, pytest.approx(reference.score(text), rel=1e-9))
        for doc_id, text in docs
    ]
    assert rows(scores_df, "doc_id", "score") == expected


def test_empty_tables(spark):
    model = fit_katz(make_texts_df(spark, []))
    assert rows(model.score(make_texts_df(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert rows(model.score(make_texts_df(spark, []))) == []
