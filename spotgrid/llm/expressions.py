"""Column expressions for word-level text processing that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression inside an array function's lambda is otherwise re-evaluated for every element,
    and the optimizer may inline it there even if it is defined as a separate column.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
