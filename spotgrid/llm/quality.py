"""Rule-based text quality filtering with thresholds on length, symbols, stop words and lines.

The metrics and most default thresholds come from Rae et al., "Scaling Language Models" (2021),
appendix A. The thresholds compile to a single column expression of built-in functions, so
evaluation is a projection: it needs no Python worker or shuffle and supports streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.expressions import WORD_PATTERN, let, split_words


class Threshold(NamedTuple):
    """Inclusive bounds on a metric, enforced for texts with at least ``min_words`` words."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    min_words: int = 0


# Ratio name -> (numerator, denominator). Thresholds may reference a ratio or any of these counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)

PROSE_THRESHOLDS = (
    Threshold("n_words", minimum=10),
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("letter_word_ratio", minimum=0.8),
    # Exempt short texts, since a sentence or two may legitimately have no stop words.
    Threshold("stop_word_ratio", minimum=0.04, min_words=50),
    Threshold("repeat_word_ratio", maximum=0.2),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.3),
    Threshold("dup_line_ratio", maximum=0.3),
    Threshold("dup_line_char_ratio", maximum=0.2),
)

# The most frequent function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple(
    """the of and to a in is that it for was on with as be by have this are from
    der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les des en un du une que est pour qui dans au sur par pas avec
    de la que el en y los se del las un por con no una para su es al lo""".split()
)

# Symbols that are common in markup, tables and spam but rare in prose.
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"
_WINDOW_WORDS = 5


def quality(
    text: Column,
    thresholds: Iterable[Sequence] = PROSE_THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's ``COUNTS``, ``RATIOS``, ``failed_rules`` and ``kept`` flag.

    ``thresholds`` are rows with the fields of :class:`Threshold`. ``failed_rules`` lists the metric
    name of each violated threshold, in input order. Bounds are inclusive. Pass custom
    ``stop_words`` for other languages; matching is case-insensitive.

    Words are split on ASCII whitespace, and only lines containing a word are counted. A duplicate
    line is an exact match of an earlier line. A word counts as repeated if it belongs to any
    occurrence, including the first, of a duplicated 5-gram. Characters are counted as code points.

    Null text is treated as empty: its counts are zero, and its ratios are null and violate no
    threshold. The cost is ``O(n log n)`` for ``n`` words, and long texts are never truncated.
    """
    rules = [Threshold(*row) for row in thresholds]
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; there are {[*COUNTS, *RATIOS]}"
        )

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            metrics[name] = F.try_divide(counts[numerator], counts[denominator])
        violations = (
            F.when(_violates_threshold(rule, metrics), rule.measure) for rule in rules
        )
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return _named_struct(
            **metrics, failed_rules=failed_rules, kept=F.array_size(failed_rules) == 0
        )

    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = _named_struct(text=text, words=split_words(text), lines=lines)
    lowercase_stop_words = sorted({word.lower() for word in stop_words})
    return let(
        let(tokenized, lambda bound: _counts(bound, lowercase_stop_words)),
        evaluate_rules,
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Iterable[Sequence] = PROSE_THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`quality`, unchanged and without deduplication."""
    return docs.filter(quality(F.col(text_column), thresholds, stop_words)["kept"])


def _violates_threshold(rule: Threshold, metrics: dict[str, Column]) -> Column:
    value = metrics[rule.measure]
    is_out_of_range = (value < F.lit(rule.minimum)) | (value > F.lit(rule.maximum))
    return is_out_of_range & (metrics["n_words"] >= (rule.min_words or 0))


def _counts(tokenized: Column, stop_words: list[str]) -> Column:
    def count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter(items, condition))

    def count_chars(items: Column) -> Column:
        return F.length(F.array_join(items, ""))

    words = tokenized["words"]
    lines = tokenized["lines"]
    distinct_lines = F.array_distinct(lines)
    counts = {
        "n_words": F.array_size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.regexp_count(tokenized["text"], F.lit(_SYMBOL_PATTERN)),
        "n_letter_words": count_matching(words, lambda word: word.rlike(r"\p{L}")),
        "n_stop_words": count_matching(
            words, lambda word: F.lower(word).isin(stop_words)
        ),
        "n_repeat_words": let(_word_ngrams(words), _count_repeated_words),
        "n_lines": F.array_size(lines),
        "line_chars": count_chars(lines),
        "n_bullet_lines": count_matching(
            lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)
        ),
        "n_ellipsis_lines": count_matching(
            lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN)
        ),
        "n_dup_lines": F.array_size(lines) - F.array_size(distinct_lines),
        "dup_line_chars": count_chars(lines) - count_chars(distinct_lines),
    }
    return _named_struct(**{name: count.cast("long") for name, count in counts.items()})


def _word_ngrams(words: Column) -> Column:
    """Return all n-grams of ``_WINDOW_WORDS`` words as space-joined strings."""

    def build_ngram(_: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )

    return F.transform(F.slice(words, _WINDOW_WORDS, F.array_size(words)), build_ngram)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    indexed_ngrams = F.transform(
        windows, lambda text, start: _named_struct(text=text, start=start)
    )
    starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
    all_distinct = F.array_size(F.array_distinct(windows)) == F.array_size(windows)
    return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
