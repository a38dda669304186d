"""Queries that run the corpus operators on full tables of a data directory with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm.alignment import align_tokens, with_link_support
from spotgrid.llm.decontamination import find_benchmark_leaks
from spotgrid.llm.embeddings import cluster_embeddings
from spotgrid.llm.frames import staged
from spotgrid.llm.katz import fit_katz
from spotgrid.llm.language import fit_language_profiles
from spotgrid.llm.mixing import mix_sources, compute_repetition_rates
from spotgrid.llm.passages import remove_repeated_passages
from spotgrid.llm.quality import quality
from spotgrid.llm.simhash import cluster_by_simhash
from spotgrid.llm.style_tree import extract_main_text
from spotgrid.llm.tokenization import load_tokenizer
from spotgrid.llm.url_rules import ALLOW, BLOCK, classify_urls, create_rule_table
from spotgrid.llm.warc import read_warc, resolve_revisits, write_warc
from spotgrid.sources.tables import Tables
from spotgrid.workspace import output_folder

# Crawl policy as (verdict, host and path prefix) pairs.
SITE_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
# Tokenizers used for token alignment: byte-level BPE and SentencePiece.
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(Tables(spark, data_dir).path(table))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "text",
        "size(removed) > 0 AS has_repeats",
        "aggregate(removed, 0L, (sum, cut) -> sum + cut.end - cut.start) AS removed_chars",
        "removed",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster within its label."""
    return cluster_embeddings(
        read_input(spark, data_dir, "embeddings"), 0.93, group_column="label"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory, read them back and return per-record metadata.

    Revisit records report the size and digest of the referenced payload. Corruption fails the job.
    """
    warc_dir = output_folder(spark, output_dir)
    write_warc(read_input(spark, data_dir, "pages"), warc_dir)
    payload = F.expr(
        "if(error IS NULL, payload, raise_error(concat_ws(' in ', error, archive)))"
    )
    records = read_warc(spark, warc_dir).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        F.length(payload).cast("long").alias("bytes"),
        F.sha1(payload).alias("digest"),
    )
    return resolve_revisits(staged(records), ["page_id", "bytes", "digest"]).selectExpr(
        "page_id",
        "coalesce(bytes, original.bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked under the crawl policy."""
    return classify_urls(
        read_input(spark, data_dir, "pages"), create_rule_table(spark, SITE_RULES)
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    docs = read_input(spark, data_dir, "documents")
    return cluster_by_simhash(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    docs = read_input(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=4)
    prediction = fit_language_profiles(docs.filter(~is_held_out)).identify(
        F.col("text")
    )
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and leaked benchmark items."""
    docs, benchmark = (
        read_input(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    leaks_df = find_benchmark_leaks(docs, benchmark)
    return leaks_df.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_input(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of equal size, weighting each source by the square root of its size."""
    docs = read_input(spark, data_dir, "documents")
    return mix_sources(docs, compute_repetition_rates(docs, temperature=2))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz bigram model trained on six of seven folds."""
    docs = read_input(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=7)
    model = fit_katz(docs.filter(~is_held_out), order=2, min_count=1)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's two tokenizations and report corpus-wide support for the alignment.

    ``groups_sha256`` is the digest of the groups' token ids, serialized like ``1,2|3;4|5,6``, or an
    empty string if there are no groups.
    """
    tokenizer_a, tokenizer_b = (
        load_tokenizer(name, tokenizer_dir) for name in TOKENIZER_FILES
    )
    aligned = align_tokens(
        read_input(spark, data_dir, "documents"), tokenizer_a, tokenizer_b, compact=True
    )
    n_groups = F.expr("octet_length(groups) - octet_length(replace(groups, '|'))")
    aligned = aligned.withColumns(
        {
            "n_groups": n_groups.cast("long"),
            "groups_sha256": F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(
                ""
            ),
        }
    )
    return with_link_support(aligned.drop("groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its result against the prose quality thresholds.

    ``base_failed`` flags texts that are too short or have more than 20% repeated words.
    """
    docs = read_input(spark, data_dir, "documents")
    quality_df = docs.select("doc_id", quality(F.col("text")).alias("quality"))
    return quality_df.select("doc_id", "quality.*").selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document belongs to the holdout fold, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
