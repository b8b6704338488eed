"""Spatial index that partitions donors into cells of bounded size and routes probes to them.

Each block starts as one cell. An oversized cell is split into up to about two hundred branches at
the medians of a sample of its donors. This repeats until no cell is oversized, so the number of
levels is logarithmic in the table size. Sampling only affects the split positions: every donor is
assigned to exactly one branch.

Each branch has a *region*, the part of space defined by its splits, and a *bounding box*, the
actual extent of its donors. Both are stored in DataFrames and broadcast when small enough (see
``routing``). A cell is identified by its path: the block, then one branch number per level. A
probe's *home cells* are those whose regions may contain it.
"""

import math
import operator
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    nullif,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway.functions.numeric import sum_columns
from gangway.operators.lookup import Lookup
from gangway.operators.neighbours.kernels import split_into_regions
from gangway.operators.neighbours.routing import Router, build_level
from gangway.runtime import materialize, materialize_with_metrics
from gangway.settings import CELL_DONORS

# A probe visits every cell along its missing axis, so larger tables get larger cells rather than
# more of them, up to the configured size limit.
_SMALL_CELL_DONORS = 32_768
_FULL_CELLS_PER_TABLE = 12

_SAMPLE_PER_CELL = 8192
_SAMPLE_PER_BRANCH = 64
_HASH_RANGE = 1 << 52
_CELL_SPLITS_SCHEMA = "cell string, depth int, forks array<struct<axis: int, cut: double, upto: int, above: int>>"

# Sets of axes are stored as a bitmask in a single long.
MAX_AXES = 63


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _axis_bitmask(conditions: Iterable[Column]) -> Column:
    return sum_columns(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


def _region_bounds(axis: str) -> dict[str, Column]:
    """Return a region's bounds on an axis. A region for missing values is unbounded on it."""
    upper = nullif(f"upto_{axis}", lit(-math.inf))
    return {
        f"above_{axis}": coalesce(f"above_{axis}", lit(-math.inf)),
        f"upto_{axis}": coalesce(upper, lit(math.inf)),
    }


def _probe_bounds(axis: str) -> dict[str, Column]:
    """Return a probe's bounds on an axis: its value, or an unbounded range if that is null."""
    return {
        f"from_{axis}": coalesce(axis, lit(-math.inf)),
        f"to_{axis}": coalesce(axis, lit(math.inf)),
    }


def _overlaps_region(axis: str) -> Column:
    return expr(f"to_{axis} > above_{axis} AND from_{axis} <= upto_{axis}")


def _squared_axis_distance(axis: str) -> Column:
    gap = expr(f"greatest(low_{axis} - to_{axis}, from_{axis} - high_{axis}, 0D)")
    return gap * gap


def _log_span(axis: str) -> Column:
    """Return log1p of the distance to the bounding box's far edge, or 0 for a null probe value."""
    span = expr(f"greatest(high_{axis} - {axis}, {axis} - low_{axis}, 0D)")
    return log1p(least(span, lit(sys.float_info.max)))


def _mean_over_shared_axes(squares: Iterable[Column]) -> Column:
    # Of the probe's non-null axes, a donor shares at least those on which the box is bounded and
    # at most those in offered_axes, so this is a lower bound on its distance.
    return try_divide(
        sum_columns(squares), expr("bit_count(offered_axes & known_axes)")
    )


def _descend_into_branch(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", concat_ws("/", "cell", "branch")).drop("branch")


def _compute_regions(
    oversized: DataFrame, axes: Sequence[str], capacity: int, level: int
) -> Lookup:
    """Split oversized cells into regions, targeting at most half of ``capacity`` per branch."""
    branch_donors = max(1, capacity // 2)
    max_points = min(_SAMPLE_PER_BRANCH, branch_donors)
    fraction = least(lit(max_points / branch_donors), _SAMPLE_PER_CELL / col("donors"))
    uniform_hash = pmod(xxhash64("donor", lit(level)), lit(_HASH_RANGE)) / _HASH_RANGE
    bounds_ddl = ", ".join(
        f"above_{axis}: double, upto_{axis}: double" for axis in axes
    )
    schema = StructType.fromDDL(
        f"{_CELL_SPLITS_SCHEMA}, regions array<struct<{bounds_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def split_cell(sample: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [split_into_regions(sample, axes, max_points)], arrow_schema
        )

    samples = oversized.where(uniform_hash < fraction).groupBy("cell")
    return Lookup(
        samples.applyInArrow(split_cell, schema), ["cell"], depth=F.max("depth")
    )


def _assign_branches(
    donors: DataFrame, regions: Lookup, axes: Sequence[str]
) -> DataFrame:
    """Assign each donor a branch by traversing its cell's split tree. Unsplit cells use 0."""
    node = col("node")
    is_above = get("point", get("fork_axes", node)) > get("fork_cuts", node)
    child = get(when(is_above, col("above")).otherwise(col("upto")), node)
    # Flat arrays keep each step's expression small. Leaves are negative, so F.get returns null.
    fields = {"fork_axes": "axis", "fork_cuts": "cut", "upto": "upto", "above": "above"}
    split_columns = (col("forks")[field].alias(name) for name, field in fields.items())
    traversal = (
        regions.part(["cell"], col("depth") > 0, "cell", *split_columns)
        .join(donors, ["donor"])
        .withColumns(
            {"point": array(*axes), "node": when(isnull("upto"), -1).otherwise(0)}
        )
    )
    for _ in range(regions.measured["depth"] or 0):
        traversal = traversal.withColumn("node", coalesce(child, node))
    return traversal.select(*donors.columns, (-1 - node).alias("branch"))


def _summarize_branches(
    assigned: DataFrame, regions: Lookup, axes: Sequence[str]
) -> Lookup:
    """Compute each branch's size, region and bounding box (unbounded on axes with any nulls)."""
    size = count("*")
    bounding_box = [
        coalesce(when(count(axis) == size, agg(axis)), lit(default)).alias(
            f"{side}_{axis}"
        )
        for axis in axes
        for side, agg, default in (("low", F.min, -math.inf), ("high", F.max, math.inf))
    ]
    any_mask = _axis_bitmask(count(axis) > 0 for axis in axes)
    all_mask = _axis_bitmask(count(axis) == size for axis in axes)
    exploded = regions.table.select(
        "cell", posexplode("regions").alias("branch", "region")
    )
    branches = (
        assigned.groupBy("cell", "branch")
        .agg(
            size.alias("donors"),
            any_mask.alias("offered_axes"),
            all_mask.alias("closed_axes"),
            *bounding_box,
        )
        .join(exploded.select("cell", "branch", "region.*"), ["cell", "branch"], "left")
        .withColumns(
            {
                name: bound
                for axis in axes
                for name, bound in _region_bounds(axis).items()
            }
        )
    )
    return Lookup(branches, ["cell"], largest=F.max("donors"))


@dataclass(frozen=True)
class DonorIndex:
    """Partitioned ``donors`` (cell, donor and axis columns) with branch metadata for each level."""

    donors: DataFrame
    donor_count: int
    axes: Sequence[str]
    levels: Sequence[Lookup]

    @classmethod
    def build(
        cls, donors: DataFrame, axes: Sequence[str], most_copies: int
    ) -> "DonorIndex":
        """Index (block, donor, axes) rows, with at most ``most_copies`` duplicates of any point."""
        donors, metrics = materialize_with_metrics(
            donors.withColumnRenamed("block", "cell"),
            count=count("*"),
            one_block=F.min("cell") == F.max("cell"),
        )
        max_size, levels = metrics["count"], []
        target_size = max(_SMALL_CELL_DONORS, max_size // _FULL_CELLS_PER_TABLE)
        # Splits cannot separate duplicate points, so a cell must fit several groups of them.
        capacity = max(
            min(target_size, CELL_DONORS.value(donors.sparkSession)), 4 * most_copies
        )
        sizes = donors.groupBy("cell").agg(count("*").alias("donors"))
        while max_size > capacity:
            if metrics["one_block"] and not levels:
                oversized = donors.withColumn("donors", lit(max_size))
            else:
                oversized_cells = Lookup(
                    sizes.where(col("donors") > capacity), ["cell"]
                )
                if oversized_cells.is_empty:
                    break
                oversized = oversized_cells.join(donors, ["donor"], "inner")
            regions = _compute_regions(oversized, axes, capacity, len(levels))
            assigned = materialize(_assign_branches(donors, regions, axes))
            levels.append(_summarize_branches(assigned, regions, axes))
            donors = _descend_into_branch(assigned)
            max_size = levels[-1].measured["largest"]
            sizes = _descend_into_branch(levels[-1].table).select("cell", "donors")
        return cls(donors, metrics["count"], axes, levels)

    def home_cells(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and ``cell`` whose region may contain it."""
        return self._descend(probes, col("at_home")).select(*probes.columns, "cell")

    def tightest_cells(self, probes: DataFrame, k: int) -> DataFrame:
        """Assign each probe the home ``cell`` with the highest donor density around it.

        Density is estimated by volume, since the distance to a bounding box's far corner is a poor
        measure for long-tailed data. If no cell guarantees ``k`` donors, the probe gets one row for
        each of its home cells.
        """
        if not self.levels:
            return self.home_cells(probes)
        if self._is_small:
            return self._routed(probes, lambda router: router.tightest(k))
        has_k_donors = (col("donors") >= k) & expr("getbit(closed_axes, target) = 1")
        log_volume_per_donor = sum_columns(map(_log_span, self.axes)) - log("donors")
        sort_key = when(has_k_donors, log_volume_per_donor).otherwise(math.inf)
        rank = F.rank().over(Window.partitionBy("probe").orderBy(sort_key))
        ranked = self._descend(probes, col("at_home")).withColumn("rank", rank)
        return ranked.where(col("rank") == 1).select(*probes.columns, "cell")

    def cells_in_reach(self, probes: DataFrame, max_distance: Column) -> DataFrame:
        """Return one row per probe and ``cell`` that may have a donor within ``max_distance``.

        Home cells are checked against the probe's full ``radius`` instead.
        """
        if self.levels and self._is_small:
            return self._routed(
                probes.withColumn("reach", max_distance), Router.in_reach
            ).drop("reach")
        limit = when(col("at_home"), col("radius")).otherwise(max_distance)
        lower_bound = _mean_over_shared_axes(map(_squared_axis_distance, self.axes))
        return self._descend(probes, lower_bound <= limit).select(
            *probes.columns, "cell"
        )

    @property
    def _is_small(self) -> bool:
        return all(level.is_small for level in self.levels)

    @cached_property
    def _sent_levels(self) -> Broadcast:
        levels = [build_level(level.table.toArrow()) for level in self.levels]
        return self.donors.sparkSession.sparkContext.broadcast(levels)

    def _routed(
        self, probes: DataFrame, route_fn: Callable[[Router], Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        """Return one row per probe and ``cell`` from ``route_fn``, in one pass over all levels."""
        levels, axes = self._sent_levels, self.axes

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from route_fn(Router(batch, levels.value, axes))

        probes_with_mask = probes.withColumn(
            "known_axes", _axis_bitmask(map(isnotnull, axes))
        )
        schema = probes_with_mask.withColumn("cell", col("block")).schema
        return probes_with_mask.mapInArrow(route_batches, schema).drop("known_axes")

    def _descend(self, probes: DataFrame, predicate: Column) -> DataFrame:
        """At each level, join probes to their cells' few hundred branches and apply ``predicate``.

        Each output row keeps the metadata columns of the last branch that it matched.
        """
        can_donate = expr(
            "getbit(offered_axes, target) = 1 AND (offered_axes & known_axes) <> 0"
        )
        is_home = col("at_home") & _all_of(map(_overlaps_region, self.axes))
        visits = probes.withColumns(
            {
                "cell": col("block"),
                "at_home": lit(True),
                "known_axes": _axis_bitmask(map(isnotnull, self.axes)),
                **{
                    name: bound
                    for axis in self.axes
                    for name, bound in _probe_bounds(axis).items()
                },
            }
        )
        probe_columns = visits.columns
        for level, branches in enumerate(self.levels):
            if level > 0:
                # Whole-stage codegen over two levels emits a method too long for the JVM to compile.
                visits = materialize(visits.select(*probe_columns))
            candidates = branches.join(visits, ["probe"], "inner").withColumn(
                "at_home", is_home
            )
            visits = _descend_into_branch(candidates.where(can_donate & predicate))
        return visits
