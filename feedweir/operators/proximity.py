"""Build a proximity graph of geographic points without enumerating all pairs."""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from feedweir.cluster import materialize, materialize_with_metrics, write_aside
from feedweir.operators.joins import Lookup
from feedweir.operators.records import union_sources

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Distance threshold in cell widths. It is just over a cell's diagonal, so all points in a cell
# are neighbours, and under 2, so a neighbour is at most two cells away along any axis.
_REACH = 1.75
# After this many subdivisions, a cell is narrower than the rounding error of its coordinates.
_FINEST_LEVEL = 44


def neighbour_links(points: DataFrame, km: float) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``km``.

    ``points`` has ``node``, ``lat`` and ``lon``. Points are assigned to a 3D grid, which has no
    discontinuity at the poles or the date line. Each point gets an edge to its cell's
    representative, and two nearby cells get an edge if any pair of their points is within range.

    Cell pairs are accepted if their sample points are within range, and pruned if their bounding
    boxes are not. Only unresolved pairs are subdivided and checked again, so the cost of a dense
    cell is limited to the part that lies on the boundary of the other cell's range.
    """
    radius = _REACH / (2 * math.sin(km / (2 * EARTH_RADIUS_KM)))
    xyz_df = materialize(
        points.selectExpr(
            "node",
            f"{radius}D * cos(radians(lat)) * cos(radians(lon)) AS x",
            f"{radius}D * cos(radians(lat)) * sin(radians(lon)) AS y",
            f"{radius}D * sin(radians(lat)) AS z",
        )
    )
    cells = Lookup(_cell_bounding_boxes(xyz_df, level=0), "cell")
    members = cells.join(_assign_grid_cells(xyz_df, level=0), "inner", stored=True)
    edges = [members.selectExpr("node AS a", "member AS b")]

    candidates = _nearby_cell_pairs(cells.rows, radius)
    for level in range(1, _FINEST_LEVEL + 1):
        checked_pairs, metrics = materialize_with_metrics(
            _filter_by_box_distance(candidates),
            write_aside,
            undecided=expr("count_if(NOT close)"),
        )
        edges.append(checked_pairs.filter("close").select("a", "b"))
        if not metrics["undecided"]:
            break
        unresolved_pairs = checked_pairs.join(
            edges[-1].distinct(), ["a", "b"], "left_anti"
        )
        cell_ids = unresolved_pairs.selectExpr("explode(array(a_cell, b_cell)) AS cell")
        unresolved_cells = Lookup(cell_ids.distinct(), "cell")
        remaining_df = unresolved_cells.join(
            _assign_grid_cells(xyz_df, level - 1), "left_semi", stored=True
        )
        candidates = _subdivide_cell_pairs(
            unresolved_pairs, _cell_bounding_boxes(remaining_df, level)
        )
    return union_sources(edges)


def _position_sql(coordinates: Iterable[str]) -> str:
    """Build the SQL expression for an ``(x, y, z)`` struct."""
    return "struct({} AS x, {} AS y, {} AS z)".format(*coordinates)


def _assign_grid_cells(xyz_df: DataFrame, level: int) -> DataFrame:
    cell = _position_sql(f"floor({axis} * {2**level})" for axis in _AXES)
    return xyz_df.withColumn("cell", expr(cell))


def _cell_bounding_boxes(xyz_df: DataFrame, level: int) -> DataFrame:
    """Return a representative ``member`` and bounding ``box`` per occupied ``cell`` of a level."""
    box = struct(
        struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        F.min(struct(*_AXES)).alias("sample"),
    )
    cells = _assign_grid_cells(xyz_df, level).groupBy("cell")
    return cells.agg(F.min("node").alias("member"), box.alias("box"))


def _nearby_cell_pairs(cells: DataFrame, radius: float) -> DataFrame:
    """Return unique pairs of occupied cells at most two apart, probing only surface cells."""
    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    neighbours = ", ".join(
        _position_sql(map("cell.{} + {}".format, _AXES, offset))
        for offset in forward_offsets
    )
    left = cells.selectExpr("*", f"explode(array({neighbours}))").toDF(
        "a_cell", "a", "a_box", "b_cell"
    )
    squared_norm = " + ".join(f"pow(b_cell.{axis} + 0.5D, 2)" for axis in _AXES)
    on_surface = f"abs(sqrt({squared_norm}) - {radius}D) <= {_REACH / 2}D"
    return left.filter(on_surface).join(cells.toDF("b_cell", "b", "b_box"), "b_cell")


def _filter_by_box_distance(candidates: DataFrame) -> DataFrame:
    """Keep pairs whose bounding boxes are within range; set ``close`` if their samples are too."""

    def within_range_sql(delta_template: str) -> str:
        squares = (f"pow({delta_template.format(axis)}, 2)" for axis in _AXES)
        return f"{' + '.join(squares)} <= {_REACH**2}D"

    box_gap = (
        "greatest(a_box.low.{0} - b_box.high.{0}, b_box.low.{0} - a_box.high.{0}, 0)"
    )
    is_close = within_range_sql("a_box.sample.{0} - b_box.sample.{0}")
    return candidates.filter(within_range_sql(box_gap)).selectExpr(
        "a", "b", "a_cell", "b_cell", f"{is_close} AS close"
    )


def _subdivide_cell_pairs(pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
    parent_cell = _position_sql(f"shiftright(cell.{axis}, 1)" for axis in _AXES)
    for side in ("a", "b"):
        children = child_cells.selectExpr(
            f"{parent_cell} AS whole", f"cell AS {side}_cell", f"box AS {side}_box"
        )
        pairs = (
            pairs.withColumnRenamed(f"{side}_cell", "whole")
            .join(children, "whole")
            .drop("whole")
        )
    return pairs
