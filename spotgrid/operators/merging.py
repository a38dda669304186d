"""Merge multiple price sources into a single history by source priority.

A price is valid until the next one, and sources differ in resolution. Mixing two sources within a
day would produce a curve that neither published, so each zone-day is taken from a single source.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.market import OSLO, Market
from spotgrid.operators.bundles import BundleSpec
from spotgrid.operators.points import (
    ZONE_DAY_KEYS,
    explode_day_bundles,
    usable_points,
    with_day_time,
)
from spotgrid.workspace import materialize

_PROVENANCE_COLUMNS = ["trust", "saved_at", "file_id"]


def merge_sources(sources: Mapping[str, DataFrame], market: Market = OSLO) -> DataFrame:
    """Merge named sources, highest priority first, into ``(zone, ts, price, source, known_at)``.

    Each source has the columns ``zone, ts, price, known_at``. Each zone-day takes its points from
    the first source that has valid points for it. Points are deduplicated per timestamp by keeping
    the latest ``known_at``, with ties broken by the highest price. Gaps are not filled.

    If a source also has a ``file_id`` column, its files are not mixed either: each zone-day uses
    only the file with the latest ``known_at``, with ties broken by the highest id.

    The sources are read once into partial bundles per zone-day. An aggregation selects each day's
    source and file, and only their partial bundles are merged, regardless of how many times the day
    was downloaded or saved.
    """

    def select_candidates(rank: int, source_name: str) -> DataFrame:
        points = usable_points(sources[source_name])
        file_exprs = ["known_at AS saved_at", "bigint(file_id) AS file_id"]
        if "file_id" not in points.columns:
            file_exprs = ["timestamp(NULL) AS saved_at", "bigint(NULL) AS file_id"]
        return points.selectExpr(
            "zone", "ts", "known_at", "price", f"{-rank} AS trust", *file_exprs
        )

    bundle_spec = BundleSpec(
        [*ZONE_DAY_KEYS, *_PROVENANCE_COLUMNS], ["time"], ["known_at", "price"]
    )
    points = reduce(
        DataFrame.union, (select_candidates(*source) for source in enumerate(sources))
    )
    partials = bundle_spec.pack(with_day_time(points, market))
    # Wrap the join key in a struct so the join is null-safe for null zones.
    partials = materialize(partials.withColumn("day", F.struct(*ZONE_DAY_KEYS)))
    best_provenance = partials.groupBy("day").agg(
        F.max(F.struct(*_PROVENANCE_COLUMNS)).alias("chosen")
    )
    joined = partials.repartition("day").join(best_provenance.hint("merge"), "day")
    day_bundles = bundle_spec.merge(
        joined.filter(F.struct(*_PROVENANCE_COLUMNS) >= F.col("chosen"))
    )
    source = F.get(F.lit(list(sources)), -F.col("trust")).alias("source")
    return explode_day_bundles(bundle_spec, day_bundles).select(
        "zone", "ts", "price", source, "known_at"
    )
