"""Tests for the nearest-neighbour search against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit, split, when

from gangway.operators.neighbours import NeighbourSearch
from gangway.operators.neighbours.index import DonorIndex
from gangway.operators.neighbours.kernels import find_nearest_in_cell
from gangway.plans.imputation import approx_nearest_donors
from gangway.runtime import create_small_df
from gangway.schema import MEASURES
from gangway.settings import CELL_DONORS, CELL_PROBES
from gangway.sources.tables import read_table

FEATURES = ("a", "b", "c", "d")


def brute_force_neighbours(receivers, donors, k):
    """Map each missing (row, column) to its k nearest (mean squared distance, donor) pairs."""
    neighbours = {}
    for row, column in zip(*np.nonzero(np.isnan(receivers))):
        squared_diffs = (donors - receivers[row]) ** 2
        shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
        candidates = np.flatnonzero((shared_counts > 0) & ~np.isnan(donors[:, column]))
        distances = (
            np.nansum(squared_diffs[candidates], axis=1) / shared_counts[candidates]
        )
        top_k = np.argsort(distances, kind="stable")[:k]
        if len(top_k):
            neighbours[row, column] = list(zip(distances[top_k], candidates[top_k]))
    return neighbours


def points_to_df(spark, points):
    columns = {"id": np.arange(len(points)), **dict(zip(FEATURES, points.T))}
    return spark.createDataFrame(pa.table(columns))


def collect_donors(neighbours_df):
    donors = {}
    for row in sorted(neighbours_df.collect(), key=lambda row: row.donor_rank):
        donors.setdefault((row.id, FEATURES.index(row.column_name)), []).append(
            row.donor_key
        )
    return donors


def expected_donors(receivers, donors, k):
    neighbours = brute_force_neighbours(receivers, donors, k)
    return {key: [donor for _, donor in pairs] for key, pairs in neighbours.items()}


def with_gaps(points, missing_rate, seed=1):
    return np.where(
        np.random.default_rng(seed).random(points.shape) < missing_rate, np.nan, points
    )


def make_long_tailed_points(num_rows):
    rng = np.random.default_rng(0)
    return np.round(rng.lognormal(3, 2, (num_rows, 4))) * (
        rng.random((num_rows, 4)) < 0.6
    )


def make_duplicate_heavy_points(num_rows):
    points = make_long_tailed_points(num_rows)
    points[::2] = 7
    return points


def make_distant_clusters(num_rows):
    rng = np.random.default_rng(0)
    return rng.normal(0, 1e-3, (num_rows, 4)) + 1e9 * rng.integers(-1, 2, (num_rows, 1))


def make_complementary_sources(num_rows):
    points = make_long_tailed_points(num_rows)
    points[::2, :2] = points[1::2, 2:] = np.nan
    points[:3] = 5
    return points


DATASETS = {
    "long tails": with_gaps(make_long_tailed_points(3000), 0.05),
    "many gaps and ties": with_gaps(
        np.random.default_rng(0).integers(0, 5, (1500, 4)), 0.4
    ),
    "mostly copies": with_gaps(make_duplicate_heavy_points(2000), 0.1),
    "far apart clusters": with_gaps(make_distant_clusters(1500), 0.1),
    "complementary sources": make_complementary_sources(1500),
}


@pytest.mark.parametrize("name", DATASETS)
def test_multi_cell_search_matches_brute_force(spark, configure, name):
    configure(CELL_DONORS, 100)
    points = DATASETS[name]
    neighbours_df = NeighbourSearch(FEATURES, "id").nearest_donors(
        points_to_df(spark, points)
    )
    assert collect_donors(neighbours_df) == expected_donors(points, points, 5)


def test_multi_level_sliced_search_matches_brute_force(spark, configure):
    configure(CELL_DONORS, 64)
    configure(CELL_PROBES, 40)
    donors = with_gaps(np.random.default_rng(0).normal(size=(30_000, 4)), 0.02)
    receivers = with_gaps(np.random.default_rng(2).normal(0, 3, (100, 4)), 0.2)
    search = NeighbourSearch(FEATURES, "id", k=3)
    neighbours_df = search.nearest_donors(
        points_to_df(spark, receivers), points_to_df(spark, donors)
    )
    assert collect_donors(neighbours_df) == expected_donors(receivers, donors, 3)


def test_index_caps_cell_size_keeps_all_donors_and_prunes_most_cells(spark, configure):
    configure(CELL_DONORS, 64)
    points = np.random.default_rng(0).normal(size=(30_000, 4))
    donors = (
        points_to_df(spark, points)
        .withColumnRenamed("id", "donor")
        .withColumn("block", lit(""))
    )
    index = DonorIndex.build(donors, FEATURES, most_copies=5)
    cell_sizes = index.donors.groupBy("cell").count().toPandas()["count"]
    assert len(index.levels) > 1
    assert (cell_sizes.sum(), cell_sizes.max() <= 64) == (len(points), True)

    query_columns = {"a": lit(None).cast("double"), "target": lit(0)}
    probes = (
        donors.where("donor < 100")
        .withColumnRenamed("donor", "probe")
        .withColumns(query_columns)
    )
    assert 100 <= index.home_cells(probes).count() < 0.02 * 100 * len(cell_sizes)


def test_every_donor_lies_within_its_assigned_region(spark, configure):
    configure(CELL_DONORS, 256)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4_000, 4)).round(1)
    points[rng.random(points.shape) < 0.05] = np.nan
    df = points_to_df(spark, points).replace(np.nan, None)
    donors = df.withColumnRenamed("id", "donor").withColumn("block", lit(""))
    index = DonorIndex.build(donors, FEATURES, most_copies=5)

    top_branch = split("cell", "/")[1].cast("int")
    assigned_df = index.donors.withColumn("branch", top_branch).join(
        index.levels[0].table, "branch"
    )
    out_of_bounds = " OR ".join(
        f"{axis} <= above_{axis} OR {axis} > upto_{axis}" for axis in FEATURES
    )
    assert index.levels[0].table.count() > 30
    assert (assigned_df.count(), assigned_df.where(out_of_bounds).count()) == (
        len(points),
        0,
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 60), st.just(4)),
        elements=st.sampled_from([np.nan, 0.0, 1.0, 1e12, 1e200, 1e-161])
        | st.floats(-1e6, 1e6),
    ),
    st.integers(1, 6),
)
def test_single_cell_search_matches_brute_force(points, k):
    rows, targets = np.nonzero(np.isnan(points))
    id_columns = dict.fromkeys(["probe", "cell", "slice"], rows)
    query_columns = {"target": targets, "radius": np.full(len(rows), np.inf)}
    probes = pa.table(
        {**id_columns, **query_columns, **dict(zip(FEATURES, points[rows].T))}
    )
    donors = pa.table(
        {"donor": np.arange(len(points)), **dict(zip(FEATURES, points.T))}
    )
    actual = {}
    for match in find_nearest_in_cell(probes, donors, FEATURES, k).to_pylist():
        key = (match["probe"], match["target"])
        actual.setdefault(key, []).append((match["mean_square"], match["donor"]))
    assert actual == brute_force_neighbours(points, points, k)


def test_peak_memory_is_bounded_when_all_donors_tie():
    num_rows = 3000
    ids = np.arange(num_rows)
    query_columns = {
        "target": np.zeros(num_rows, int),
        "radius": np.full(num_rows, np.inf),
    }
    points = {"a": np.full(num_rows, np.nan), "b": ids / 7}
    probes = pa.table(
        {**dict.fromkeys(["probe", "cell", "slice"], ids), **query_columns, **points}
    )
    donors = pa.table({"donor": ids, "a": ids / 3, "b": np.zeros(num_rows)})
    tracemalloc.start()
    matches = find_nearest_in_cell(probes, donors, ["a", "b"], k=2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches["donor"].to_pylist() == [0, 1] * num_rows
    assert peak_bytes < 4 * num_rows * num_rows


def test_ties_are_broken_by_lowest_key_for_string_keys(spark):
    rows = [("r", 1.0, None), ("z", 0.0, 30.0), ("b", 2.0, 10.0), ("m", 2.0, 20.0)]
    df = create_small_df(spark, rows, "name string, a double, b double")
    neighbours = NeighbourSearch(["a", "b"], "name", k=2).nearest_donors(df).collect()
    assert sorted((row.donor_rank, row.donor_key) for row in neighbours) == [
        (1, "b"),
        (2, "m"),
    ]
    assert {(row.distance, row.filled_value) for row in neighbours} == {(2**0.5, 15)}


def test_blocking_key_restricts_donors_to_same_block(spark, configure):
    configure(CELL_DONORS, 100)
    points = DATASETS["long tails"]
    blocking_key = when(col("id") < 20, "").when(col("id") < 1000, "x")
    df = points_to_df(spark, points).withColumn("ship", blocking_key)
    expected = {
        (row + start, column): [donor + start for donor in donors]
        for start, end in [(0, 20), (20, 1000), (1000, len(points))]
        for (row, column), donors in expected_donors(
            *[points[start:end]] * 2, k=5
        ).items()
    }
    neighbours_df = NeighbourSearch(FEATURES, "id", block_by=["ship"]).nearest_donors(
        df
    )
    assert collect_donors(neighbours_df) == expected


def test_high_dimensional_search_matches_brute_force(spark, configure):
    configure(CELL_DONORS, 100)
    points = with_gaps(np.random.default_rng(0).integers(0, 50, (600, 34)), 0.01)
    columns = [f"c{i}" for i in range(points.shape[1])]
    df = spark.createDataFrame(
        pa.table({"id": np.arange(600), **dict(zip(columns, points.T))})
    )
    neighbours = NeighbourSearch(columns, "id", k=1).nearest_donors(df).collect()
    actual = {
        (row.id, columns.index(row.column_name)): [row.donor_key] for row in neighbours
    }
    assert actual == expected_donors(points, points, 1)


def test_approximate_search_has_high_recall(spark, medium_dir, configure):
    configure(CELL_DONORS, 1000)
    train = (
        read_table(spark, medium_dir, "train_passengers").orderBy("row_id").toPandas()
    )
    points = train[list(MEASURES)].to_numpy()
    exact_radii = {
        (train.row_id[row], MEASURES[column]): np.sqrt(6 * nearest[-1][0])
        for (row, column), nearest in brute_force_neighbours(points, points, 5).items()
    }
    result = approx_nearest_donors(spark, medium_dir).toPandas()
    grouped = result.groupby(["row_id", "column_name"])
    assert grouped.donor_row_id.nunique().to_dict() == dict.fromkeys(exact_radii, 5)
    assert np.allclose(result.filled_value, grouped.donor_value.transform("mean"))
    max_distances = np.array(
        [exact_radii[key] for key in zip(result.row_id, result.column_name)]
    )
    assert (result.distance <= max_distances).groupby(
        max_distances == 0
    ).mean().min() >= 0.9


@pytest.mark.parametrize("arguments", [{"columns": []}, {"k": 0}, {"slack": -0.1}])
def test_rejects_invalid_search_arguments(arguments):
    with pytest.raises(ValueError, match="A search"):
        NeighbourSearch(**{"columns": FEATURES, "row_key": "id", **arguments})
