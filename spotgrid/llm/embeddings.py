"""Find near-duplicate embeddings with an exact metric range join.

The approach follows Das Sarma, He and Chaudhuri, "ClusterJoin" (2014). For unit vectors, a cosine
similarity of at least ``t`` equals a distance of at most ``sqrt(2 - 2t)``. Each vector is assigned
to the cell of its nearest pivot, its home cell. By the triangle inequality, it can match a vector
in another cell only if it is within that distance of the hyperplane bisecting the two pivots, and
only then is it replicated to that cell. Cells are joined independently. Pivots are sampled, but
they affect only performance, never the result.

Identical vectors are deduplicated before the search. Large cells are split into blocks, and each
pair of blocks forms a tile processed by one task. A tile emits link counts and a spanning forest
instead of all matching pairs. If the vectors have no cluster structure, pivots prune nothing: cost
is then quadratic within a group, as for any exact method, but is still evenly distributed.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.arrays import flattened
from spotgrid.llm.frames import staged
from spotgrid.llm.linking import NO_LINKS, build_spanning_stars, with_component_id
from spotgrid.operators.tuning import compute_once, join_skewed

_ROWS_PER_BATCH = 256
# Prevent rounding error from excluding a vector from a cell where it has a match.
_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    group_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_size: int = 2048,
    max_pivot_values: int = 4_000_000,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``(id, n_links, component_id, kept)`` for each row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine`` and,
    when ``group_column`` is given, their groups are equal and non-null. ``n_links`` counts a row's
    direct links, ``component_id`` is the smallest id in its connected component, and ``kept`` is
    true when that is the row's own id.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked. Vectors of different lengths are never linked to each other, but duplicate rows are. A
    row with a null id is linked normally, but never supplies a component id and is not kept.

    About one pivot is sampled per ``cell_size`` distinct vectors, capped at ``max_pivot_values``
    elements across all pivots. ``cell_size`` is also the block size.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _link_similar_points(tile, min_cosine)

    rows = _with_points(vectors, id_column, vector_column, group_column)
    points = staged(
        rows.filter("point IS NOT NULL")
        .groupBy("point")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    cells = _cell_ids(
        _sample_pivots(points, cell_size, max_pivot_values),
        math.sqrt(2 - 2 * min_cosine),
    )
    assigned_points = staged(
        points.select("node", "copies", "point.*", cells.alias("cells"))
    )
    tile_results = staged(
        _assign_tiles(assigned_points, cell_size)
        .groupBy("tile")
        .applyInArrow(join_tile, "node long, root long, links long")
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(points, tile_results.select("node", "root")).join(
        link_counts, "node", "left"
    )
    component_id = F.coalesce("component_id", "id")
    return join_skewed(rows, components, "point", "left").select(
        F.col("id").alias(id_column),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _with_points(
    vectors: DataFrame, id_column: str, vector_column: str, group_column: str | None
) -> DataFrame:
    """Return ``(id, point)``, where ``point`` is a vector and its space key, or null if invalid."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        (F.col(group_column).cast("string") if group_column else F.lit("")).alias(
            "label"
        ),
    )
    is_valid = F.expr(
        "label IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
        " AND exists(vector, x -> x != 0)"
    )
    space = F.concat_ws(" ", F.array_size("vector"), "label").alias("space")
    return compute_once(rows, point=F.when(is_valid, F.struct(space, "vector"))).select(
        "id", "point"
    )


def _sample_pivots(
    points: DataFrame, cell_size: int, max_values: int
) -> dict[str, np.ndarray]:
    """Return a bounded sample of unit vectors by space. A space with no pivots is a single cell."""
    count, max_dimension = points.agg(
        F.count("*"), F.max(F.array_size("point.vector"))
    ).first()
    n_pivots = min(count // cell_size, max_values // (max_dimension or 1))
    if not n_pivots:
        return {}
    sample_df = points.filter(
        F.pmod(F.xxhash64("point"), count // n_pivots) == 0
    ).select("point.*")
    by_space = defaultdict(list)
    for space, vector in sample_df.limit(n_pivots).collect():
        by_space[space].append(np.array(vector, float))
    return {
        space: _l2_normalize(np.stack(vectors)) for space, vectors in by_space.items()
    }


def _cell_ids(pivots: dict[str, np.ndarray], radius: float) -> Column:
    """Return an array column of each point's home cell followed by its replica cells."""

    @F.arrow_udf("array<int>")
    def find_cells(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        cell_ids = [[0]] * len(spaces)
        for space in pivots.keys() & spaces.unique().to_pylist():
            space_rows = np.flatnonzero(pc.equal(spaces, space))
            for rows in np.split(
                space_rows, range(_ROWS_PER_BATCH, len(space_rows), _ROWS_PER_BATCH)
            ):
                home_cells, replica_masks = _assign_cells(
                    _l2_normalize(_to_matrix(vectors.take(rows))), pivots[space], radius
                )
                for row, home_cell, replica_mask in zip(
                    rows, home_cells, replica_masks, strict=True
                ):
                    cell_ids[row] = [home_cell, *np.flatnonzero(replica_mask).tolist()]
        return pa.array(cell_ids, pa.list_(pa.int32()))

    return find_cells("point.space", "point.vector")


def _assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the cells it is replicated to.

    Replication between two cells goes in one direction only, so each pair of vectors is compared at
    most once. The direction alternates with the parity of the cell ids to balance the load.
    """
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius * pivot_distances + _TOLERANCE
    )
    id_deltas = np.arange(len(pivots)) - home_cells[:, None]
    return home_cells, near_boundary & np.where(
        id_deltas % 2 == 1, id_deltas > 0, id_deltas < 0
    )


def _assign_tiles(assigned_points: DataFrame, block_size: int) -> DataFrame:
    """Explode each point into every tile of its block.

    Home (``resident``) points are paired with all points in the cell, replicas only with home points.
    """
    members = assigned_points.select(
        "*", F.posexplode("cells").alias("place", "number")
    ).selectExpr(
        "struct(space, number) AS cell",
        "place = 0 AS resident",
        "node",
        "copies",
        "vector",
    )
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / block_size).alias("homes"),
        F.ceil(F.count_if(~F.col("resident")) / block_size).alias("guests"),
    )
    block_expr = (
        "if(resident, pmod(hash(node), homes), homes + pmod(hash(node), guests))"
    )
    # Use a single struct key so a cell's tiles are shuffled out of the partition that joined it.
    tile_expr = (
        "struct(cell, least(block, other) AS low, greatest(block, other) AS high)"
    )
    return (
        join_skewed(members, block_counts.filter("homes > 0"), "cell")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, homes + if(resident, guests, 0) - 1))")
        )
        .selectExpr(f"{tile_expr} AS tile", "block", "node", "copies", "vector")
    )


def _link_similar_points(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return a tile's linked points, each with its linked row count and smallest reachable node."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    low = tile["tile"][0]["low"]
    high = tile["tile"][0]["high"]
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], block)) for block in (low, high)
    )
    right_vectors = vectors[right].T
    link_counts = np.zeros(len(tile), np.int64)
    stars = NO_LINKS
    for rows in np.split(left, range(_ROWS_PER_BATCH, len(left), _ROWS_PER_BATCH)):
        is_linked = (
            vectors[rows] @ right_vectors / np.outer(norms[rows], norms[right])
            >= min_cosine
        )
        if low == high:
            is_linked &= rows[:, None] < right
        row_indices, column_indices = np.nonzero(is_linked)
        edges = np.stack((rows[row_indices], right[column_indices]))
        np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
        stars = build_spanning_stars(stars, edges)
    roots = nodes.copy()
    roots[stars[0]] = nodes[stars[1]]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return flattened(vectors)[0].astype(float).reshape(len(vectors), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines and keeping squares in float range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
