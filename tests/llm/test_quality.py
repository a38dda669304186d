"""Tests for quality rules against Python and SQL references, and on single-rule violations."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spotgrid.llm import queries, statements
from spotgrid.llm.quality import (
    PROSE_THRESHOLDS,
    RATIOS,
    STOP_WORDS,
    Threshold,
    filter_by_quality,
    quality,
)
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    count_id_text_pairs,
    keeps_clashing_columns,
    prose,
    run_sql,
    make_texts_df,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_quality(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    trimmed = [line.strip(" \t\v\f\r") for line in lines]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_stop_words": sum(word.lower() in STOP_WORDS for word in words),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_bullet_lines": sum(line[0] in "-*•‣◦" for line in trimmed),
        "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in trimmed),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))),
    }
    for name, (numerator, denominator) in RATIOS.items():
        metrics[name] = (
            metrics[numerator] / metrics[denominator] if metrics[denominator] else None
        )
    failed_rules = [
        name
        for name, low, high, min_words in PROSE_THRESHOLDS
        if metrics[name] is not None and len(words) >= min_words
        if not (low or 0) <= metrics[name] <= (high or metrics[name])
    ]
    return metrics | {"failed_rules": failed_rules, "kept": not failed_rules}


def evaluate_quality(spark, texts: list, *quality_args) -> list[dict]:
    docs_df = make_texts_df(spark, enumerate(texts))
    return [
        result
        for _, result in rows(
            docs_df.select("doc_id", quality(docs_df.text, *quality_args))
        )
    ]


def sentence(seed: int) -> str:
    return f"The {prose(seed, 5)} of {prose(1000 + seed, 5)}."


def test_query_matches_sql_and_python_references(spark, medium_data):
    result_df = queries.quality_rules(spark, medium_data)
    expected_counts = run_sql(medium_data, statements.QUALITY_COUNTS_SQL)
    assert_same_rows(result_df.select(expected_counts.column_names), expected_counts)
    docs = rows(queries.read_input(spark, medium_data, "documents"), "doc_id", "text")
    reference = [(doc_id, plain_quality(text)) for doc_id, text in docs]
    expected = [
        (doc_id, row["kept"], ",".join(row["failed_rules"]))
        for doc_id, row in reference
    ]
    assert rows(result_df, "doc_id", "kept", "failed_rules") == expected
    assert 0.7 < sum(passed for _, passed, _ in expected) / len(docs) < 1


def test_rules_compile_to_single_projection_of_builtin_functions(spark, small_data):
    plan = get_physical_plan(queries.quality_rules(spark, small_data))
    assert not re.search("Exchange|Python|Arrow|Generate|Aggregate", plan)
    assert (
        plan.count("split(") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_each_violation_fails_only_its_own_rule(spark):
    clean = [sentence(seed) for seed in range(10)]
    cases = {
        "n_words": "Only these few words here.",
        "mean_word_length": " ".join(
            f"{word}-endlessly" for word in prose(1, 20).split()
        ),
        "symbol_ratio": f"{clean[0]} #tag #another",
        "letter_word_ratio": f"{clean[0]} 2021 2022 2023 2024",
        "stop_word_ratio": prose(1, 50, "qxz"),
        "repeat_word_ratio": " ".join([*clean[:3], clean[0]]),
        "bullet_line_ratio": "\n".join(f" • {line}" for line in clean),
        "ellipsis_line_ratio": "..\r\n".join(clean),
        "dup_line_ratio": "\nReply\n".join(clean),
        "dup_line_char_ratio": "\n".join(["x" * 50, *clean[:2], "x" * 50]),
    }
    assert list(cases) == [rule.measure for rule in PROSE_THRESHOLDS]
    actual = evaluate_quality(spark, ["\n".join(clean), *cases.values()])
    assert [row["failed_rules"] for row in actual] == [[], *([name] for name in cases)]


def test_edge_case_texts_match_python_reference(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "b", "Für", "😀", "<", "…", "-", "\xa0", "\x85", "7"]
    separators = [" ", " ", " ", "\n", "\n", "\r\n", "\t", "\x0b\x0c", ""]
    texts = [
        "".join(
            rng.choice(tokens[: 3 + length % 9]) + rng.choice(separators)
            for _ in range(length)
        )
        for length in list(range(60)) * 4
    ]
    long_text = prose(1, 100_000)
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "la " * 100_000,
        f"{long_text}\n" * 2,
    ]
    assert evaluate_quality(spark, texts) == list(map(plain_quality, texts))


def test_custom_thresholds_load_from_table_with_inclusive_bounds(spark):
    schema = "measure string, minimum double, maximum double, min_words int"
    rules_df = create_small_df(
        spark, schema, [("n_words", 2, 3, None), ("n_stop_words", 1, None, 3)]
    )
    actual = evaluate_quality(
        spark, ["og", "x y", "x y z", "x OG z", "x og z w"], rules_df.collect(), ["Og"]
    )
    expected = [["n_words"], [], ["n_stop_words"], [], ["n_words"]]
    assert [row["failed_rules"] for row in actual] == expected
    assert evaluate_quality(spark, [None], [], [])[0]["kept"]
    with pytest.raises(ValueError, match="n_wrods"):
        quality(F.col("text"), [Threshold("n_wrods", 1)])


def test_filter_returns_valid_rows_unchanged(spark):
    valid_docs = [(1, sentence(1)), (1, sentence(1)), (None, sentence(2))]
    valid_docs.append((2, " ".join(map(sentence, range(2000, 12_000, 7)))))
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [*valid_docs, (3, None), (4, "")])
    )
    result = collect_dicts(filter_by_quality(docs_df))
    assert count_id_text_pairs(result) == Counter(valid_docs) and all(
        map(keeps_clashing_columns, result)
    )
    assert collect_dicts(filter_by_quality(make_texts_df(spark, []))) == []
