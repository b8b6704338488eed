"""Tests that the per-row cost of imputation and aggregation stays roughly constant at scale."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from gangway.functions.text import split_part
from gangway.operators import groups
from gangway.operators.lookup import Lookup
from gangway.operators.neighbours import NeighbourSearch, kernels, search
from gangway.operators.neighbours.index import DonorIndex
from gangway.operators.statistics import mode_values
from gangway.runtime import create_small_df
from gangway.settings import HOT_KEY_ROWS
from gangway.sources.workspace import Workspace
from tests.helpers import get_query_plan
from tests.test_neighbours import (
    FEATURES,
    DATASETS,
    brute_force_neighbours,
    points_to_df,
    make_long_tailed_points,
    with_gaps,
)

EXTREME_VALUES = [np.nan, 0.0, 1.0, -1e308, 1e308, 1e200, 1e12, 1e-161]
CELL_DATASETS = {
    **DATASETS,
    "extremes": np.random.default_rng(0).choice(EXTREME_VALUES, (1500, 4)),
}


def nearest_in_one_cell(points, k, radius=np.inf):
    rows, targets = np.nonzero(np.isnan(points))
    id_columns = dict.fromkeys(["probe", "cell", "slice"], rows)
    query_columns = {"target": targets, "radius": np.full(len(rows), radius)}
    probes = pa.table(
        {**id_columns, **query_columns, **dict(zip(FEATURES, points[rows].T))}
    )
    donors = pa.table(
        {"donor": np.arange(len(points)), **dict(zip(FEATURES, points.T))}
    )
    neighbours = {}
    for match in kernels.find_nearest_in_cell(probes, donors, FEATURES, k).to_pylist():
        key = (match["probe"], match["target"])
        neighbours.setdefault(key, []).append((match["mean_square"], match["donor"]))
    return neighbours


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("name", CELL_DATASETS)
@pytest.mark.parametrize(
    ("k", "radius"), [(1, np.inf), (40, np.inf), (5, 4.0), (5, 0.0)]
)
def test_bounding_box_search_matches_brute_force(monkeypatch, name, k, radius):
    monkeypatch.setattr(kernels, "_FEWEST_BOXED_PAIRS", 0)
    points = CELL_DATASETS[name]
    expected = {
        key: within_radius
        for key, nearest in brute_force_neighbours(points, points, k).items()
        if (within_radius := [pair for pair in nearest if pair[0] <= radius])
    }
    assert nearest_in_one_cell(points, k, radius) == expected


def test_comparisons_per_missing_value_grow_slowly_with_cell_size(monkeypatch):
    comparison_counts = []
    original_offer = kernels._TopKNeighbours.offer

    def counting_offer(self, probe, donors, distances):
        comparison_counts.append(distances.size)
        original_offer(self, probe, donors, distances)

    def comparisons_per_missing_value(num_rows):
        comparison_counts.clear()
        neighbours = nearest_in_one_cell(
            with_gaps(np.unique(make_long_tailed_points(num_rows), axis=0), 0.02), k=5
        )
        return sum(comparison_counts) / len(neighbours)

    monkeypatch.setattr(kernels._TopKNeighbours, "offer", counting_offer)
    assert comparisons_per_missing_value(160_000) < 2 * comparisons_per_missing_value(
        20_000
    )


def test_home_cells_per_probe_grow_slowly_with_table_size(spark):
    def count_home_cells(num_rows):
        feature_exprs = ("EXP(hash(id) / 2e8) AS a", "hash(id, 1) / 1e12 AS b")
        donors = spark.range(num_rows).selectExpr(
            "'' AS block", "id AS donor", *feature_exprs
        )
        probe_exprs = (
            "block",
            "donor AS probe",
            "DOUBLE(NULL) AS a",
            "b",
            "0 AS target",
        )
        index = DonorIndex.build(donors, ["a", "b"], most_copies=5)
        return index.home_cells(
            donors.where("donor = 0").selectExpr(*probe_exprs)
        ).count()

    assert count_home_cells(1_600_000) < 1.5 * count_home_cells(400_000)


def test_candidate_shuffle_excludes_probe_feature_columns(spark, monkeypatch):
    shuffled_columns = set()
    original_best = search._best
    monkeypatch.setattr(
        search,
        "_best",
        lambda df, k: shuffled_columns.update(df.columns) or original_best(df, k),
    )
    NeighbourSearch(FEATURES, "id").nearest_donors(
        points_to_df(spark, DATASETS["long tails"])
    )
    assert shuffled_columns == {"probe", "donor", "mean_square", "donor_value"}


def test_mode_values_avoids_sort(spark, monkeypatch):
    df = spark.range(100).selectExpr(
        "STRING(LEAST(id, 98)) AS name", "id < 50 AS count"
    )
    plans, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: plans.append(get_query_plan(self)) or original_collect(self),
    )
    assert mode_values(df, df.columns) == {"name": "98", "count": False}
    assert plans and ") Sort" not in "".join(plans)


def test_group_size_histogram_aggregates_before_collecting_hot_keys(
    spark, configure, monkeypatch
):
    plans = []

    def lookup_spy(table, keys, **metrics):
        plans.append(get_query_plan(table))
        return Lookup(table, keys, **metrics)

    configure(HOT_KEY_ROWS, 10)
    monkeypatch.setattr(groups, "Lookup", lookup_spy)
    df = spark.range(100).selectExpr("LEAST(id, 80) AS family")
    histogram = groups.GroupSizeHistogram(df, ["family"], {})
    assert histogram.hot == {
        "family": list(df.where("family = 80").select(xxhash64("*")).first())
    }
    assert plans[0].count(") HashAggregate") == 4


def test_split_part_avoids_splitting_entire_string(spark):
    texts = ["", "/", "//", "///", "a", "a/b", "a/b/", "a//c", "/b/ç/d", None]
    df = create_small_df(spark, zip(texts), "code string").repartition(1)
    parts_df = df.select("code", split_part("code", "/", 2))
    expected = {text: dict(enumerate((text or "").split("/"))).get(2) for text in texts}
    assert dict(parts_df.collect()) == expected
    assert "split(" not in get_query_plan(parts_df)


def test_dictionary_encoding_is_disabled_only_for_staging_tables(spark, tmp_path):
    workspace = Workspace.open(spark, str(tmp_path))
    df = spark.range(0, 999, 1, 1).select(lit(7))

    def is_dictionary_encoded(table_factory, name):
        assert table_factory(name).replace(df).collect() == df.collect()
        (file,) = tmp_path.rglob(f"{name}/*/part-*.parquet")
        return pq.read_metadata(file).row_group(0).column(0).has_dictionary_page

    assert is_dictionary_encoded(
        workspace.result, "final"
    ) and not is_dictionary_encoded(workspace.stage, "passing")
