"""Build a shuffled training corpus from a table of documents in five stages.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. See each stage's operator for how it handles null, empty and very long
texts, null ids, duplicate rows and empty tables.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm.decontamination import Contamination
from spotgrid.llm.frames import StagingArea, unique_column_name
from spotgrid.llm.language import filter_by_language, fit_language_profiles
from spotgrid.llm.mixing import mix_sources, compute_repetition_rates
from spotgrid.llm.passages import remove_repeated_passages
from spotgrid.llm.queries import read_input
from spotgrid.llm.simhash import drop_near_duplicates
from spotgrid.session import get_cluster_session
from spotgrid.sinks.files import read_table, write_table
from spotgrid.workspace import output_folder

_log = logging.getLogger(__name__)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages present in the ``lang`` column.

    Texts that are null, contain no letters or match no language profile are dropped. A document's
    own ``lang`` may be null, but if all are null there are no profiles and every row is dropped.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Exact duplicate rows count as a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Documents emptied by the removal are dropped. Unmodified documents are kept, even if empty.
    """
    removed_col = unique_column_name(docs, "removed")
    deduped_df = remove_repeated_passages(docs, removed_column=removed_col)
    is_modified = F.array_size(removed_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_modified | (F.col("text") != "")).drop(removed_col)


def drop_benchmark_leaks(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    report_dir: str | None = None,
    drop_for_short_items: bool = False,
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Writes a table of document counts per item to ``report_dir``, which defaults to a new directory
    in shared storage. Items shorter than five words are only reported, unless
    ``drop_for_short_items`` is set.
    """
    contamination = Contamination(docs, read_input(spark, sf_dir, "benchmark"))
    report_dir = output_folder(spark, report_dir)
    write_table(contamination.by_item(), report_dir)
    leaked_df = read_table(spark, report_dir).filter("n_documents > 0")
    stats_df = leaked_df.agg(F.count("*"), F.count_if("is_short"), F.max("n_documents"))
    item_count, short_count, max_docs = stats_df.first()
    if item_count:
        summary = "%d benchmark items leak (%d short ones), into up to %d documents each; see %s"
        _log.warning(summary, item_count, short_count, max_docs, report_dir)
    return contamination.clean(drop_for_short_items)


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to a weight proportional to the square root of its size, then shuffle.

    Adds the ``copy`` and ``shuffle_key`` columns. Null is treated as a separate source.
    """
    return mix_sources(docs, compute_repetition_rates(docs, temperature=2))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_and_shuffle),
]


def run(spark: SparkSession, sf_dir: str, **decontamination_options) -> DataFrame:
    """Run all stages on the ``documents`` table, passing options to the decontamination stage.

    Each intermediate result is staged in shared storage until the next stage has written its own.
    """
    docs = read_input(spark, sf_dir, "documents")
    staging = StagingArea(spark)
    overrides = {
        drop_benchmark_leaks: partial(drop_benchmark_leaks, **decontamination_options)
    }
    *upstream_stages, final_stage = (overrides.get(stage, stage) for _, stage in STAGES)
    for stage in upstream_stages:
        previous_docs = docs
        docs = staging(stage(spark, docs, sf_dir))
        staging.release(previous_docs)
    return final_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a training corpus, and write it as the newest version of a Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder of the table to write"
    )
    parser.add_argument(
        "--report-dir", help="the folder for the table of leaks by benchmark item"
    )
    parser.add_argument(
        "--drop-for-short-items",
        action="store_true",
        help="also drop the documents that hold a benchmark item of under five words",
    )
    options = vars(parser.parse_args(arguments))
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    write_table(run(get_cluster_session(), data_dir, **options), output_dir)


if __name__ == "__main__":
    main()
