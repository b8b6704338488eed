"""K-nearest-neighbour donor search for missing values, without a cross join.

1. Rows are deduplicated. Identical incomplete rows become one *probe* (query point) per missing
   column. Among identical donors, only the ``k`` with the lowest keys can ever be selected.
2. The donors are partitioned into cells of bounded size (see ``index``).
3. A probe may fall in the regions of several cells, because it is unconstrained along a missing
   axis. The tightest of these cells is searched first. The ``k``-th nearest donor there gives a
   search radius, an upper bound on the distance to the true nearest donors.
4. Every cell whose bounding box intersects that radius is then searched. Each cell returns only
   candidates within the radius, and a window function keeps the ``k`` nearest.

Hot cells are salted across several tasks, so neither side of a comparison grows with the table
size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from gangway.functions import alias_columns
from gangway.functions.numeric import known_number, null_count
from gangway.operators import Transform
from gangway.operators.columns import require_columns
from gangway.operators.lookup import Lookup
from gangway.operators.neighbours.index import MAX_AXES, DonorIndex
from gangway.operators.neighbours.kernels import find_nearest_in_cell
from gangway.runtime import (
    materialize,
    materialize_with_count,
    run_concurrently,
    choose_task_count,
)
from gangway.settings import CELL_PROBES

_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 100_000

# Each salted slice replicates its cell's donors, so slice size scales with the table, as cells do.
_SMALL_SLICE_PROBES = 32_768
_SLICES_FOR_ALL_PROBES = 2

_UNBOUNDED = float("inf")


@dataclass(frozen=True)
class NeighbourSearch:
    """Search for the ``k`` nearest eligible donors of each missing value.

    An eligible donor has a value in the missing column and shares at least one non-missing column
    with the row. Donors are ranked by the unscaled mean squared difference over the shared
    ``columns``, with ties broken by the lowest ``row_key``. With ``block_by``, a donor must also
    match the row on those columns, using null-safe equality.

    The search is exact unless ``slack`` is above 0. In that case it skips cells that barely overlap
    a row's search radius, and a returned donor may be up to ``1 + slack`` times as far as the true
    neighbour of the same rank. As with any spatial search, pruning is effective for up to about ten
    columns.
    """

    columns: Sequence[str]
    row_key: str
    k: int = 5
    block_by: Sequence[str] = ()
    slack: float = 0.0

    def __post_init__(self) -> None:
        if not 1 <= len(self.columns) <= MAX_AXES:
            raise ValueError(f"A search compares 1 to {MAX_AXES} columns")
        if self.k < 1 or self.slack < 0:
            raise ValueError(
                "A search needs at least one neighbour, and no negative slack"
            )

    def nearest_donors(
        self, rows: DataFrame, donors: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per missing value in ``rows`` and matched donor.

        Donors come from ``donors``, which defaults to ``rows``. Adds column_name, donor_rank
        (1-based), donor_key, distance, donor_value and filled_value, the mean of the matched donor
        values. The distance is Euclidean over the shared columns, scaled up to the full number of
        columns.
        """
        probe_window = Window.partitionBy("block", *self._axes, "target")
        lookup = self._lookup(
            self._matches(rows, donors),
            lit(list(self.columns))[col("target")].alias("column_name"),
            col("donor_rank"),
            col("donor").alias("donor_key"),
            sqrt(len(self.columns) * col("mean_square")).alias("distance"),
            col("donor_value"),
            avg("donor_value").over(probe_window).alias("filled_value"),
        )
        keyed_df = self._keyed(rows.where(self._has_gap()), lookup)
        return lookup.join(keyed_df, [self.row_key], "inner").drop(*lookup.keys)

    def prepare_fill(
        self, rows: DataFrame, donors: DataFrame | None = None
    ) -> Transform:
        """Run the search eagerly and return a transform that imputes with the donors' mean.

        A missing value without donors stays null. Apply the transform to these same rows; columns
        not used by the search may have changed in the meantime.
        """
        mean_exprs = {
            f"_fill_{i}": avg(when(col("target") == i, col("donor_value")))
            for i in range(len(self.columns))
        }
        means_df = (
            self._matches(rows, donors)
            .groupBy("block", *self._axes)
            .agg(*alias_columns(mean_exprs))
        )
        lookup = self._lookup(means_df, *map(col, mean_exprs))
        imputed_columns = {
            column: coalesce(known_number(column), mean_column)
            for column, mean_column in zip(self.columns, mean_exprs)
        }

        def impute(df: DataFrame) -> DataFrame:
            joined_df = lookup.join_where(
                self._keyed(df, lookup), [self.row_key], self._has_gap()
            )
            return joined_df.withColumns(imputed_columns).select(*df.columns)

        return impute

    @property
    def _axes(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.columns))]

    def _vector(self) -> dict[str, Column]:
        """Return the blocking key and feature expressions that determine a row's donors."""
        block_key = to_json(struct(*self.block_by)) if self.block_by else lit("")
        return {
            "block": block_key,
            **dict(zip(self._axes, map(known_number, self.columns))),
        }

    def _has_gap(self) -> Column:
        return null_count(map(known_number, self.columns)) > 0

    def _lookup(self, vectors_df: DataFrame, *values: Column) -> Lookup:
        join_keys = {f"_{name}": col(name) for name in ("block", *self._axes)}
        return Lookup(
            vectors_df.select(*alias_columns(join_keys), *values), list(join_keys)
        )

    def _keyed(self, rows: DataFrame, lookup: Lookup) -> DataFrame:
        return rows.withColumns(dict(zip(lookup.keys, self._vector().values())))

    def _probes(self, rows: DataFrame) -> DataFrame:
        """Return one row per distinct vector and missing ``target`` column.

        Probe IDs are non-deterministic, so materialize the result before using them.
        """
        axes = self._axes
        missing_indices = array(*(when(isnull(axis), i) for i, axis in enumerate(axes)))
        return (
            rows.select(*alias_columns(self._vector()))
            .where(null_count(axes).between(1, len(axes) - 1))
            .distinct()
            .withColumn("target", explode(missing_indices))
            .dropna(subset="target")
            .withColumns(
                {"probe": monotonically_increasing_id(), "radius": lit(_UNBOUNDED)}
            )
        )

    def _eligible_donors(self, donors: DataFrame) -> DataFrame:
        """Return donors with at least two non-missing features, keeping up to ``k`` per vector.

        Spark also applies the rank filter before the shuffle, so large groups of duplicates are
        not shuffled.
        """
        vector_columns = ["block", *self._axes]
        # Leading with a hash lets the sort resolve nearly all comparisons on the first key.
        dedup_window = Window.partitionBy(
            xxhash64(*vector_columns), *vector_columns
        ).orderBy("donor")
        return (
            donors.select(
                *alias_columns(self._vector()), col(self.row_key).alias("donor")
            )
            .dropna(thresh=2, subset=self._axes)
            .withColumn("copy", row_number().over(dedup_window))
            .where(col("copy") <= self.k)
            .drop("copy")
        )

    def _matches(self, rows: DataFrame, donors: DataFrame | None) -> DataFrame:
        """Return the ``k`` nearest donors for each probe."""
        donors = rows if donors is None else donors
        for df in (rows, donors):
            require_columns(df, [self.row_key, *self.columns, *self.block_by])
        index, (probes, probe_count) = run_concurrently(
            rows.sparkSession,
            [
                lambda: DonorIndex.build(
                    self._eligible_donors(donors), self._axes, self.k
                ),
                lambda: materialize_with_count(self._probes(rows)),
            ],
        )
        initial_cells = index.tightest_cells(
            _repartition_probes(probes, probe_count), self.k
        )
        top_k_df = _best(
            _search_cells(initial_cells, probe_count, index, self.k), self.k
        )
        if index.levels:
            bounded_probes = materialize(_with_search_radius(probes, top_k_df, self.k))
            pruning_radius = col("radius") / (1 + self.slack) ** 2
            probe_cells = index.cells_in_reach(
                _repartition_probes(bounded_probes, probe_count), pruning_radius
            )
            top_k_df = _best(
                _search_cells(probe_cells, probe_count, index, self.k), self.k
            )
        # Join the probe values only to the top-k candidates, which stay in rank order.
        return top_k_df.join(probes.drop("radius").hint("merge"), "probe")


def _with_search_radius(probes: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Set each probe's radius from its current ``k``-th donor; with fewer it stays unbounded."""
    kth_donor_df = top_k_df.where(col("donor_rank") == k).select("probe", "mean_square")
    joined_df = probes.join(kth_donor_df, "probe", "left")
    return joined_df.withColumn("radius", coalesce("mean_square", "radius")).drop(
        "mean_square"
    )


def _repartition_probes(probes: DataFrame, probe_count: int) -> DataFrame:
    """Repartition probes by row count, since they are small in bytes but expensive to process."""
    num_tasks = _choose_task_count(probes, probe_count)
    return probes.repartition(num_tasks, F.hash("probe")) if num_tasks > 1 else probes


def _choose_task_count(df: DataFrame, rows: int) -> int:
    return choose_task_count(
        df.sparkSession, rows, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )


def _best(offers: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("probe").orderBy("mean_square", "donor")
    )
    return offers.withColumn("donor_rank", rank).where(col("donor_rank") <= k)


def _search_cells(
    probe_cells: DataFrame, probe_count: int, index: DonorIndex, k: int
) -> DataFrame:
    """Cogroup probes and donors by cell and return the ``k`` nearest per probe-cell pair."""
    axes = index.axes
    schema = StructType([probe_cells.schema["probe"], index.donors.schema["donor"]])
    schema = schema.add("mean_square", DoubleType()).add("donor_value", DoubleType())
    empty_table = to_arrow_schema(schema).empty_table()

    def search_cell(probes: pa.Table, donors: pa.Table) -> pa.Table:
        if not (len(probes) and len(donors)):
            return empty_table
        return find_nearest_in_cell(probes, donors, axes, k).select(
            empty_table.column_names
        )

    num_tasks = _choose_task_count(probe_cells, index.donor_count + probe_count)
    grouped_probes, grouped_donors = (
        df.repartition(num_tasks, "cell", "slice").groupBy("cell", "slice")
        for df in _salt_hot_cells(probe_cells, probe_count, index)
    )
    return grouped_probes.cogroup(grouped_donors).applyInArrow(search_cell, schema)


def _salt_hot_cells(
    probe_cells: DataFrame, probe_count: int, index: DonorIndex
) -> tuple[DataFrame, DataFrame]:
    """Salt the probes of each hot cell into slices, and replicate its donors to every slice."""
    target_slice_size = max(_SMALL_SLICE_PROBES, probe_count // _SLICES_FOR_ALL_PROBES)
    slice_size = min(target_slice_size, CELL_PROBES.value(probe_cells.sparkSession))
    if probe_count <= slice_size:
        return probe_cells.withColumn("slice", lit(0)), index.donors.withColumn(
            "slice", lit(0)
        )
    probe_cells = materialize(probe_cells)
    slice_counts_df = probe_cells.groupBy("cell").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    hot_cells = Lookup(slice_counts_df.where(col("slices") > 1), ["cell"])
    num_slices = coalesce("slices", lit(1))
    probe_salt = pmod(xxhash64("probe"), num_slices)
    donor_salts = explode(sequence(lit(0), num_slices - 1))
    return (
        hot_cells.join(probe_cells, ["probe"])
        .withColumn("slice", probe_salt)
        .drop("slices"),
        hot_cells.join(index.donors, ["donor"])
        .withColumn("slice", donor_salts)
        .drop("slices"),
    )
