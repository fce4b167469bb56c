"""Exact k-nearest-neighbor search in low dimensions, without a cross join.

1. Sort the points along a Z-order curve. A point's neighbors on the curve give a search radius
   that is guaranteed to contain its nearest neighbors.
2. Probe the grid cells that overlap this radius, using a grid whose cells are about as wide as the
   radius. Dense regions use fine grids and isolated points use coarse ones, so the number of
   candidates per point does not grow with the number of points.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
)

from chaincrew.sources.workspace import materialize

# Number of points to scan on each side of a point along the Z-order curve.
CURVE_SEARCH_SPAN = 32

# The grid at level n halves the space n times along every axis.
FINEST_LEVEL = 40


def nearest_neighbors(points: DataFrame, dimensions: int, limit: int) -> DataFrame:
    """Find each point's ``limit`` nearest neighbors with a different owner, by Euclidean distance.

    ``points`` has ``owner``, an ``item`` that is unique within the owner, and ``at``, an array of
    finite coordinates. The result has ``owner``, ``item``, ``position``, ``other_owner``,
    ``other_item`` and ``distance``.
    """
    points = materialize(points.select("owner", "item", "at"), "points")
    lowest, highest = points.agg(F.min(array_min("at")), F.max(array_max("at"))).first()
    grid = _SpatialGrid(dimensions, lowest or 0.0, highest or 0.0)
    query_points = materialize(_with_search_radius(points, grid, limit), "radii")
    levels = [row.level for row in query_points.select("level").distinct().collect()]

    cell_key = [f"cell_{axis}" for axis in grid.axes]
    candidates = (
        _limit_duplicate_points(points, limit)
        .select(*(col(name).alias(f"other_{name}") for name in points.columns))
        .withColumn("level", explode(lit(levels).cast("array<int>")))
        .withColumns(
            {cell_key[axis]: grid.cell(col("other_at")[axis]) for axis in grid.axes}
        )
    )
    for axis in grid.axes:
        query_points = query_points.withColumn(
            cell_key[axis], explode(grid.cells_in_radius(axis))
        )

    rank_window = Window.partitionBy("owner", "item").orderBy(
        "distance", "other_owner", "other_item"
    )
    return (
        query_points.join(candidates.hint("merge"), ["level", *cell_key])
        .withColumn("distance", grid.distance(col("at"), col("other_at")))
        .filter(
            (col("distance") <= col("radius")) & (col("owner") != col("other_owner"))
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select("owner", "item", "position", "other_owner", "other_item", "distance")
    )


class _SpatialGrid:
    """Multi-resolution grid over the points' bounding cube. Expressions read a row's ``level``."""

    def __init__(self, dimensions: int, lowest: float, highest: float) -> None:
        self.axes = range(dimensions)
        self.lowest, self.highest = lowest, highest
        self.side = (highest - lowest) or 1.0

    def distance(self, left: Column, right: Column) -> Column:
        deltas = [left[axis] - right[axis] for axis in self.axes]
        return sqrt(reduce(add, (delta * delta for delta in deltas)))

    def level_for(self, radius: Column) -> Column:
        """Return the level whose cell width is closest to ``radius``, or the finest if it is 0."""
        level = F.round(log2(try_divide(lit(self.side), radius)))
        return greatest(least(level, lit(FINEST_LEVEL)), lit(0)).cast("int")

    def cell(self, coordinate: Column, level: Column | int | None = None) -> Column:
        cells_per_side = F.pow(lit(2.0), col("level") if level is None else level)
        return floor((coordinate - self.lowest) / self.side * cells_per_side)

    def cells_in_radius(self, axis: int) -> Column:
        # Pad the radius to cover rounding error in the distance and in the subtraction below.
        padded_radius = col("radius") + self.side * 1e-14
        start = greatest(col("at")[axis] - padded_radius, lit(self.lowest))
        end = least(col("at")[axis] + padded_radius, lit(self.highest))
        return sequence(self.cell(start), self.cell(end))

    def curve_position(self) -> Column:
        """Return a point's Z-order key: its child cell index at each level, from coarse to fine."""

        def get_child_index(level: Column) -> Column:
            axis_bits = (
                self.cell(col("at")[axis], level) % 2 * 2**axis for axis in self.axes
            )
            return reduce(add, axis_bits).cast("short")

        return transform(sequence(lit(0), lit(FINEST_LEVEL)), get_child_index)


def _with_search_radius(points: DataFrame, grid: _SpatialGrid, limit: int) -> DataFrame:
    """Add a ``radius`` covering at least ``limit`` points of other owners, and its grid ``level``.

    Any such points give a valid upper bound, so each range partition of the curve is processed
    independently.
    """
    curve_window = Window.partitionBy("stretch").orderBy("curve", "scatter")
    curve_neighbors = collect_list(struct("owner", "at")).over(
        curve_window.rowsBetween(-CURVE_SEARCH_SPAN, CURVE_SEARCH_SPAN)
    )
    distances = transform(
        F.filter("nearby", lambda other: other["owner"] != col("owner")),
        lambda other: grid.distance(col("at"), other["at"]),
    )
    max_radius = lit(2 * grid.side * len(grid.axes))
    return (
        points.withColumns(
            {"curve": grid.curve_position(), "scatter": F.hash("owner", "item")}
        )
        .repartitionByRange("curve", "scatter")
        .withColumn("stretch", spark_partition_id())
        .withColumn("nearby", curve_neighbors)
        .withColumn(
            "radius", coalesce(get(sort_array(distances), limit - 1), max_radius)
        )
        .select(*points.columns, "radius", grid.level_for(col("radius")).alias("level"))
    )


def _limit_duplicate_points(points: DataFrame, limit: int) -> DataFrame:
    """Keep only the first ``limit + 1`` owners per location, since ties are broken by owner."""
    owner_rank = dense_rank().over(Window.partitionBy("at").orderBy("owner"))
    return (
        points.withColumn("twin", owner_rank)
        .filter(col("twin") <= limit + 1)
        .drop("twin")
    )
