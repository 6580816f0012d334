"""Exact nearest-neighbour candidate search using equi-joins, at any point density.

Probes (query points) are joined to points by cell. A cell with more than ``cell_capacity`` points is split along
every axis before joining, and a probe descends only into subcells whose bounding box could contain one of its nearest
neighbours. The cost per probe is therefore logarithmic in the size of a dense cluster, and no candidate is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, when

from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.operators.keys import union_batches
from skyledger.session import materialize

# Added to distance bounds so that floating-point error or a near tie cannot exclude a candidate.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NeighbourSearch:
    """A k-nearest-neighbour search in Euclidean space.

    Points have coordinates ``point_0``, ``point_1``, ... and a ``cell``. They should be distinct, as duplicates
    cannot be split. Probes have ``probe_0``, ``probe_1``, ..., a search radius ``reach``, and one row for each
    ``cell`` within that radius.

    Attributes:
        dimensions: The number of coordinates.
        probe_key: The columns that identify a probe.
        same: Additional join keys on which probe and point must match.
        wanted: The number of nearest neighbours (k) to find per probe.
        timed: Whether to match only points whose interval ``[first, last]`` overlaps the probe's ``[since, until]``.
            In each cell, a probe's interval must start before all point intervals or end after all of them.
        cell_capacity: The maximum number of points joined to a probe in one cell.
        cuts: Split thresholds on each axis of a dense cell, in standard deviations from the mean. Must include 0.
    """

    dimensions: int
    probe_key: Sequence[str]
    same: Sequence[str] = ()
    wanted: int = 1
    timed: bool = False
    cell_capacity: int = 128
    cuts: Sequence[float] = (-0.8, 0, 0.8)

    def candidates(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Join each probe to candidate points, including at least its ``wanted`` nearest neighbours and any ties."""
        points, matches = materialize(points), []
        while not (dense_cells := materialize(self._crowded_cells(points))).isEmpty():
            points = materialize(self._split(points, dense_cells))
            matches.append(
                self._meet(probes, points.filter("part IS NULL").drop("part"))
            )
            points = points.filter("part IS NOT NULL")
            probes = materialize(self._descend(probes, points))
            points = points.drop("cell").withColumnRenamed("part", "cell")
        matches.append(self._meet(probes, points))
        return union_batches(matches).filter(
            self.distance() <= col("reach") + DISTANCE_TOLERANCE
        )

    def distance(self) -> Column:
        """Return the Euclidean distance between the probe and the point in each row."""
        return self._length("probe_# - point_#")

    def _crowded_cells(self, points: DataFrame) -> DataFrame:
        """Return the per-axis mean and standard deviation of over-capacity cells that can be split at the mean."""
        axis_stats = self._columns(
            "avg(point_#) AS centre_#", "stddev_pop(point_#) AS spread_#"
        )
        cells = points.groupBy(*self.same, "cell").agg(*self._box(), *axis_stats)
        can_split = expr(
            " OR ".join(self._per_axis("low_# <= centre_# AND centre_# < high_#"))
        )
        dense_cells = cells.filter((col("size") > self.cell_capacity) & can_split)
        return dense_cells.select(
            *self.same, "cell", *self._per_axis("centre_#", "spread_#")
        )

    def _split(self, points: DataFrame, dense_cells: DataFrame) -> DataFrame:
        """Add ``part``, the subcell ID of each point in a dense cell. It is null for points in other cells."""
        split_conditions = self._per_axis(
            *[f"point_# > centre_# + {cut}D * spread_#" for cut in self.cuts]
        )
        subcell = expr(
            f"CASE WHEN centre_0 IS NOT NULL THEN xxhash64(cell, {', '.join(split_conditions)}) END"
        )
        joined = broadcast_or_salted_join(
            points, dense_cells, [*self.same, "cell"], self._per_axis("point_#"), "left"
        )
        return joined.withColumn("part", subcell).drop(
            *self._per_axis("centre_#", "spread_#")
        )

    def _meet(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = broadcast_or_salted_join(
            probes, targets, [*self.same, "cell"], spread_by=self.probe_key
        )
        return pairs.filter("first <= until AND last >= since") if self.timed else pairs

    def _descend(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Reassign probes from dense cells to the subcells that could contain their nearest neighbours.

        If a subcell has at least ``wanted`` points, the distance to its farthest corner is an upper bound on the
        probe's search radius. Subcells entirely outside the tightened radius are pruned.
        """
        time_bounds = (
            [F.min("first").alias("first"), F.max("last").alias("last")]
            if self.timed
            else []
        )
        bounding_boxes = points.groupBy(*self.same, "cell", "part").agg(
            *self._box(), *time_bounds
        )
        min_distance = self._length("greatest(low_# - probe_#, probe_# - high_#, 0)")
        max_distance = self._length("greatest(probe_# - low_#, high_# - probe_#)")
        in_radius = col("nearest") <= col("reach") + DISTANCE_TOLERANCE
        pairs = (
            self._meet(probes, bounding_boxes)
            .withColumns(
                {
                    "nearest": min_distance,
                    "assured": when(col("size") >= self.wanted, max_distance),
                }
            )
            .filter(in_radius)
        )
        radius = least(
            "reach", F.min("assured").over(Window.partitionBy(*self.probe_key))
        )
        return (
            pairs.withColumns({"reach": radius, "cell": col("part")})
            .filter(in_radius)
            .select(probes.columns)
        )

    def _box(self) -> list[Column]:
        return [
            count("*").alias("size"),
            *self._columns("min(point_#) AS low_#", "max(point_#) AS high_#"),
        ]

    def _per_axis(self, *templates: str) -> list[str]:
        """Expand each SQL template once per axis, replacing ``#`` with the axis index."""
        return [
            template.replace("#", str(axis))
            for template in templates
            for axis in range(self.dimensions)
        ]

    def _columns(self, *templates: str) -> list[Column]:
        return [expr(sql) for sql in self._per_axis(*templates)]

    def _length(self, component: str) -> Column:
        squares = self._per_axis(f"pow({component}, 2)")
        return expr(f"sqrt({' + '.join(squares)})")
