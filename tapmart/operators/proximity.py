"""Single-linkage clustering of geographic points within a radius, without an all-pairs comparison.

Points are indexed in a 3D cubic grid, which avoids special cases at the poles and the antimeridian.
Cells are small enough that all points in a cell are within the radius of each other. Two nearby cells are
connected if any pair of their points is within the radius. A few candidates from each cell are compared first;
if none match and a cell has more points, both are subdivided into smaller boxes and only the box pairs that
could still be within the radius are compared again.
The result is exact, and dense areas need no more comparisons than sparse ones.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, exists

from tapmart.functions.expressions import exprs, literal, quoted
from tapmart.functions.geo import EARTH_RADIUS_KM, haversine
from tapmart.operators.graphs import connected_components
from tapmart.operators.lookup import lookup_join
from tapmart.operators.union import union_all
from tapmart.runtime import materialize

_AXES = "xyz"
_MAX_CANDIDATES_PER_BOX = 16
_SPLIT_BITS = 2

# The radius, in cell widths, is slightly larger than a cell's diagonal, and the pruning distance slightly
# larger again, so floating-point error cannot cause false or missed matches.
_RANGE_IN_CELLS = math.sqrt(3) * (1 + 1e-6)
_PRUNING_DISTANCE = _RANGE_IN_CELLS * (1 + 1e-6)


def proximity_clusters(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Return each ``key`` with its ``cluster_id``, the lowest key reachable in hops of at most ``radius_km``.

    ``points`` must have one row per key, with ``lat`` and ``lon``. A point without valid coordinates forms
    its own cluster.
    """
    if not 0 < radius_km < EARTH_RADIUS_KM:
        raise ValueError("radius_km must be positive and less than the earth's radius.")
    cells_per_earth_radius = _RANGE_IN_CELLS / (
        2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    )
    scale = f"if(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, {literal(cells_per_earth_radius)}, NULL)"
    indexed_points = points.selectExpr(
        f"{quoted(key)} AS point",
        "lat",
        "lon",
        f"{scale} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{scale} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{scale} * sin(radians(lat)) AS z",
        "floor(x) || ':' || floor(y) || ':' || floor(z) AS cell",
    )
    valid_points = indexed_points.filter("cell IS NOT NULL")
    # Beyond this depth a box is smaller than the floating-point precision of the coordinates.
    max_depth = int((52 - math.log2(cells_per_earth_radius)) / _SPLIT_BITS)
    locations = valid_points.drop("point").distinct()
    components = connected_components(
        union_all(_find_cell_edges(locations, radius_km, max_depth))
    )

    cells = materialize(
        valid_points.groupBy("cell")
        .agg(F.min("point").alias("lowest"))
        .join(components.withColumnRenamed("node", "cell"), "cell", "left")
        .selectExpr("cell", "lowest", "coalesce(component, cell) AS component")
    )
    cluster_ids = cells.groupBy("component").agg(F.min("lowest").alias("cluster_id"))
    cell_clusters = materialize(
        lookup_join(cells, cluster_ids, "component").select("cell", "cluster_id")
    )
    return lookup_join(
        indexed_points.select("point", "cell"), cell_clusters, "cell"
    ).selectExpr(f"point AS {quoted(key)}", "coalesce(cluster_id, point) AS cluster_id")


def _find_cell_edges(
    locations: DataFrame, radius_km: float, max_depth: int
) -> Iterator[DataFrame]:
    """Yield edges between cells that have a point pair within the radius, one DataFrame per subdivision depth.

    Boxes at ``max_depth`` cannot be subdivided, so all their locations are compared and every pair is resolved.
    """
    unresolved = None
    for depth in range(max_depth + 1):
        boxes = materialize(
            _build_boxes(locations, depth, every_place=depth == max_depth)
        )
        pairs = (
            _candidate_cell_pairs(boxes)
            if unresolved is None
            else _subdivide_box_pairs(unresolved, boxes)
        )
        compared_pairs = materialize(
            pairs.filter(_could_be_in_range(depth)).select(
                *exprs(
                    "a.cell AS source",
                    "b.cell AS target",
                    "a.box AS parent_a",
                    "b.box AS parent_b",
                ),
                *exprs(
                    f"{_MAX_CANDIDATES_PER_BOX} IN (size(a.places), size(b.places)) AS may_hold_more"
                ),
                _any_in_range(radius_km).alias("in_range"),
            )
        )
        edges = compared_pairs.filter("in_range").select("source", "target")
        yield edges
        inconclusive_pairs = compared_pairs.filter("may_hold_more AND NOT in_range")
        if inconclusive_pairs.isEmpty():
            return
        unresolved = inconclusive_pairs.join(
            edges.distinct(), ["source", "target"], "left_anti"
        )


def _build_boxes(locations: DataFrame, depth: int, every_place: bool) -> DataFrame:
    """Return each non-empty box at ``depth`` with its cell and candidate locations."""
    corner = ", ".join(
        f"floor({axis} * {2 ** (_SPLIT_BITS * depth)}) AS {axis}" for axis in _AXES
    )
    return (
        locations.selectExpr(
            "cell", f"struct({corner}) AS box", "struct(lat, lon) AS place"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY cell, box ORDER BY xxhash64(place), place) AS turn",
        )
        .filter(f"{every_place} OR turn <= {_MAX_CANDIDATES_PER_BOX}")
        .groupBy("cell", "box")
        .agg(collect_list("place").alias("places"))
    )


def _parent_box_sql(bits: int, offset: str | None = None) -> str:
    """Return SQL for the parent of ``box`` that is ``2 ** bits`` times as wide, optionally shifted by ``offset``."""
    deltas = {axis: f"{offset}.{axis}" if offset else "0" for axis in _AXES}
    fields = (
        f"shiftright(box.{axis}, {bits}) + {delta} AS {axis}"
        for axis, delta in deltas.items()
    )
    return f"struct({', '.join(fields)})"


def _candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the unique pairs of cells in the same or adjacent 2 x 2 x 2 blocks."""
    forward_offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset >= (0, 0, 0)
    ]
    offsets_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in forward_offsets
    )
    left_cells = cells.selectExpr(
        "*", "struct(*) AS a", f"posexplode(array({offsets_sql})) AS (step_no, step)"
    )
    right_cells = cells.selectExpr("struct(*) AS b", f"{_parent_box_sql(1)} AS block")
    return (
        left_cells.selectExpr("a", "step_no", f"{_parent_box_sql(1, 'step')} AS block")
        .join(right_cells, "block")
        .filter("step_no > 0 OR a.box < b.box")
    )


def _subdivide_box_pairs(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Expand each pair of parent boxes into the pairs of their child boxes."""
    for side in "ab":
        children = boxes.selectExpr(
            f"struct(*) AS {side}", f"{_parent_box_sql(_SPLIT_BITS)} AS parent_{side}"
        )
        pairs = pairs.join(children, f"parent_{side}")
    return pairs.select("a", "b")


def _could_be_in_range(depth: int) -> str:
    squared_distance = " + ".join(
        f"pow(greatest(abs(a.box.{axis} - b.box.{axis}) - 1, 0), 2)" for axis in _AXES
    )
    return f"sqrt({squared_distance}) <= {literal(_PRUNING_DISTANCE * 2 ** (_SPLIT_BITS * depth))}"


def _any_in_range(radius_km: float) -> Column:
    def has_neighbour_in_b(a: Column) -> Column:
        return exists(
            "b.places",
            lambda b: haversine(a["lat"], a["lon"], b["lat"], b["lon"]) <= radius_km,
        )

    return exists("a.places", has_neighbour_in_b)
