"""Merge ``valid_from`` to ``valid_to`` time spans into maximal runs (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.windows import preceding_rows

# Maps each column to its aggregate function, which must be safe to reapply to partial results.
Measures = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    same: str | None = None,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart.

    If ``same`` is set, a span continues a run only if that column equals the previous span's value.
    ``at_edge`` flags the first and last run of each key. A key's spans are sorted in a single task,
    so their count must be bounded; otherwise use :func:`merge_spans_by_block`.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    prev_max_end = F.max("valid_to").over(preceding_rows(window))
    gap_micros = F.unix_micros("valid_from") - F.unix_micros(prev_max_end)
    continues_run = gap_micros <= max_gap // timedelta(microseconds=1)
    if same is not None:
        continues_run &= F.lag(same).over(window) == F.col(same)
    return (
        spans.withColumns(
            {
                "opens_run": F.when(continues_run, 0).otherwise(1),
                "at_edge": prev_max_end.isNull()
                | F.lead("valid_from").over(window).isNull(),
            }
        )
        .withColumn("run", F.sum("opens_run").over(cumulative_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.max("at_edge").alias("at_edge"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("run")
    )


def merge_spans_by_block(
    spans: DataFrame,
    keys: Sequence[str],
    block_col: str,
    measures: Measures,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Run :func:`merge_spans` in two stages, for keys with long histories.

    ``block_col`` identifies a period, such as a day, that no span crosses. Blocks are merged in
    parallel, and only the first and last run of each block are then merged across blocks.
    """
    runs = merge_spans(spans, [*keys, block_col], measures, max_gap=max_gap).drop(
        block_col
    )
    merged_edge_runs = merge_spans(
        runs.filter("at_edge"), keys, measures, max_gap=max_gap
    )
    return runs.filter("NOT at_edge").unionByName(merged_edge_runs).drop("at_edge")
