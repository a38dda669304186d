"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
its literal token that occurs in the fewest URLs. URLs are joined to that index on their tokens, and
regular expressions are evaluated only for the resulting candidates.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm.frames import broadcast_if_small, staged
from spotgrid.operators.tuning import compute_once, join_skewed
from spotgrid.workspace import create_small_df

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A rule token is guaranteed to be a whole URL token unless it is next to a wildcard or ends the rule.
_COMPLETE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL as the join key for rules with no complete token, such as `*casino*`.
_CATCH_ALL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as ``("block", "example.com/de/")``."""
    return create_small_df(spark, "verdict string, rule string", rules)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``(id, host, path, rule, verdict)`` for every row of ``pages``, including duplicates.

    Host and path are both empty if the URL is null or has no ``://``.

    ``rules`` has ``verdict`` and ``rule`` columns, where a rule is a host followed by a path. It
    matches URLs on that host or any subdomain whose path starts with the rule's path; ``*`` matches
    any characters within the host or within the path. The longest matching rule wins, with ties
    broken by ``block`` over ``allow``, then by the last rule in sort order. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rules that are empty or have a null field are
    ignored, and an unknown verdict raises an error.
    """
    url = F.col(url_column)
    parsed_urls = pages.select(id_column, url_host(url), url_path(url)).toDF(
        "id", "host", "path"
    )
    parsed_urls = compute_once(parsed_urls, address=F.concat("host", "path"))
    tokens = F.array_union(
        _extract_tokens("address", _TOKEN), F.array(F.lit(_CATCH_ALL_TOKEN))
    )
    url_tokens = parsed_urls.select("address", F.explode(tokens).alias("token"))
    rule_index = staged(index_rules(rules, url_tokens))
    rule_index = broadcast_if_small(
        rule_index, F.octet_length(F.concat(*rule_index.columns))
    )
    best_matches = (
        url_tokens.join(rule_index, "token")
        .filter(F.regexp_like("address", F.col("pattern")))
        .groupBy("address")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner"))
    )
    return join_skewed(parsed_urls, best_matches, "address", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return ``(token, rule, verdict, pattern)``, keying each rule by its rarest token in the URLs."""
    verdict_error = F.raise_error(F.concat(F.lit("Unknown verdict: "), "verdict"))
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    host = _lower_ascii(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    compiled = rules.filter("rule != '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        F.concat(
            F.lit(r"(?s)\A(?:[^/]*\.)?"),
            _wildcard_to_regex(host, "[^/]*"),
            F.lit(r"(?=/|\z)"),
            _wildcard_to_regex(path, ".*"),
        ).alias("pattern"),
    )
    rule_tokens = compiled.withColumn(
        "token", F.explode_outer(_extract_tokens("rule", _COMPLETE_TOKEN))
    )
    frequencies = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    return (
        join_skewed(
            rule_tokens.fillna(_CATCH_ALL_TOKEN, "token"), frequencies, "token", "left"
        )
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
        .select("token", "rule", "verdict", "pattern")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_tokens(column: str, pattern: str) -> Column:
    return F.regexp_extract_all(column, F.lit(pattern), 0)


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(text, r"[\\^$.|?+()\[\]{}]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)
