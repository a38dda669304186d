"""The bidding zone catalog, and functions that resolve free-form zone input against it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid import schemas
from spotgrid.functions import ColumnOrName
from spotgrid.operators.tuning import join_skewed
from spotgrid.workspace import create_small_df

DEFAULT_GROUP = "norway"
ALL_ZONES = "all"

# The standard bidding-zone groups, for callers without their own catalog table.
NORWAY = ("NO_1", "NO_2", "NO_3", "NO_4", "NO_5")
DENMARK = ("DK_1", "DK_2")
SWEDEN = ("SE_1", "SE_2", "SE_3", "SE_4")
STANDARD_GROUPS = {
    "norway": NORWAY,
    "denmark": DENMARK,
    "sweden": SWEDEN,
    "nordics": (*NORWAY, *DENMARK, *SWEDEN, "FI"),
    "baltics": ("EE", "LT", "LV"),
    "DE": ("DE_LU",),
    "cwe": ("AT", "BE", "DE_LU", "FR", "NL", "PL"),
    "nsl": ("NO_2_NSL",),
}
STANDARD_ZONES = tuple(
    sorted({zone for zones in STANDARD_GROUPS.values() for zone in zones})
)

# Matches an upper-cased zone code without its underscore, capturing the country and the number.
SHORTHAND_PATTERN = r"^\p{IsWhite_Space}*(NO|DK|SE)0*([1-9]\d*|0)\p{IsWhite_Space}*\z"


@dataclass(frozen=True)
class Catalog:
    """The known zones and their groups.

    Attributes:
        zone_groups: ``(group_name, zone)`` for the standard zones, which ``all`` expands to.
        extra_zones: ``(zone, group_name)`` for additional zones; the group may be null. This table
            grows, so joins have no broadcast hint and rely on Spark's size estimates.
    """

    zone_groups: DataFrame
    extra_zones: DataFrame | None = None

    @classmethod
    def standard(cls, spark: SparkSession) -> "Catalog":
        """Create a catalog of the 22 standard zones."""
        rows = [
            (name, zone) for name, zones in STANDARD_GROUPS.items() for zone in zones
        ]
        return cls(create_small_df(spark, schemas.ZONE_GROUPS, rows))

    def zones(self) -> DataFrame:
        """Return the distinct zones."""
        return self._entries().select("zone").distinct()

    def members(self) -> DataFrame:
        """Return ``(group_name, zone)`` for the named groups."""
        return self._entries().filter("group_name IS NOT NULL").distinct()

    def groups(self) -> DataFrame:
        """Return ``(group_name, zone)`` for the named groups and the keyword ``all``."""
        return self._entries_with_keyword().filter("group_name IS NOT NULL").distinct()

    def names(self) -> DataFrame:
        """Return ``(name, zone)`` for each zone's code and group names; may contain duplicates."""
        name = F.explode(F.array("zone", "group_name")).alias("name")
        names_df = self._entries_with_keyword().select(name, "zone")
        return names_df.filter("name IS NOT NULL")

    def _entries(self) -> DataFrame:
        entries = self.zone_groups.select("group_name", "zone")
        if self.extra_zones is None:
            return entries
        return entries.unionByName(self.extra_zones.select("group_name", "zone"))

    def _entries_with_keyword(self) -> DataFrame:
        all_group_df = self.zone_groups.select(
            F.lit(ALL_ZONES).alias("group_name"), "zone"
        )
        return self._entries().unionByName(all_group_df)


def list_group_members(catalog: Catalog) -> DataFrame:
    """Return the members of every group, including ``all``, with the group size."""
    groups = catalog.groups()
    group_sizes = groups.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return join_skewed(groups, group_sizes, "group_name")


def parse_shorthand(token: ColumnOrName) -> Column:
    """Parse shorthand such as ``' no01'`` into a zone code; return null for any other token."""
    # Upper-case only the relevant letters, because ``upper`` loads the ICU tables on every executor.
    text = F.translate(token, "nodkseſ", "NODKSES")
    return F.when(
        text.rlike(SHORTHAND_PATTERN),
        F.regexp_replace(text, SHORTHAND_PATTERN, "$1_$2"),
    )


def with_default_zones(requests: DataFrame) -> DataFrame:
    """Replace null ``zones`` with the default group."""
    return requests.withColumn(
        "zones", F.coalesce("zones", F.array(F.lit(DEFAULT_GROUP)))
    )


def split_tokens(requests: DataFrame) -> DataFrame:
    """Explode ``zones`` into one row per comma-separated ``token``, without normalizing it."""
    exploded_df = requests.withColumn("token", F.explode("zones")).drop("zones")
    return exploded_df.withColumn("token", F.explode(F.split("token", ",")))


def with_candidate_names(tokens: DataFrame) -> DataFrame:
    """Add one row per lookup key ``name``: the token itself and its parsed shorthand, if any."""
    name = F.explode(F.array("token", parse_shorthand("token")))
    return tokens.withColumn("name", name).filter("name IS NOT NULL")


def match_tokens(tokens: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each token to its matching catalog ``zone`` values and add the ``kind`` of match.

    The kind is ``zone``, ``group`` or ``shorthand``. Unmatched tokens are dropped.
    """
    is_exact = F.col("name") == F.col("token")
    is_zone_code = F.col("name") == F.col("zone")
    kind = (
        F.when(is_exact & is_zone_code, "zone")
        .when(is_exact, "group")
        .when(is_zone_code, "shorthand")
    )
    matches = with_candidate_names(tokens).join(catalog.names(), "name")
    return matches.withColumn("kind", kind).filter(is_exact | is_zone_code).drop("name")


def expand_zones(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Expand ``zones`` into one row per distinct matching catalog ``zone``."""
    tokens = split_tokens(with_default_zones(requests))
    return match_tokens(tokens, catalog).drop("token", "kind").distinct()


def resolve_zones(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each request's sorted ``zones``, setting ``error`` to ``no_valid_zone`` if none match."""
    resolved_df = (
        expand_zones(requests.select("request_id", "zones"), catalog)
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list("zone")).alias("zones"))
    )
    return (
        requests.select("request_id")
        .join(resolved_df, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("zones", F.array()).alias("zones"),
            F.when(F.isnull("zones"), "no_valid_zone").alias("error"),
        )
    )


def audit_tokens(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Report how each distinct input token resolves and how many requests contain it."""
    token_counts = (
        split_tokens(requests.select("request_id", "zones"))
        .groupBy("token")
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    token_matches = (
        match_tokens(token_counts.select("token"), catalog)
        .groupBy("token")
        .agg(
            *(
                F.min(F.when(F.col("kind") == kind, F.col("zone"))).alias(f"as_{kind}")
                for kind in ("zone", "group", "shorthand")
            )
        )
    )
    return token_counts.join(token_matches, "token", "left").select(
        "token",
        F.when(F.isnotnull("as_zone"), "zone")
        .when(F.isnotnull("as_group"), "group")
        .when(F.isnotnull("as_shorthand"), "shorthand")
        .otherwise("dropped")
        .alias("kind"),
        F.coalesce(
            "as_zone", F.when(F.isnull("as_group"), F.col("as_shorthand"))
        ).alias("zone"),
        "request_count",
    )
