"""Tests that batched probe routing for small indexes matches join-based routing for large ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from gangway.operators.neighbours.index import DonorIndex
from gangway.operators.neighbours.kernels import split_into_regions
from gangway.settings import CELL_DONORS
from tests.helpers import get_query_plan

FEATURES = ["a", "b", "c"]


def test_small_index_routes_probes_to_same_cells_without_join(
    spark, configure, monkeypatch
):
    configure(CELL_DONORS, 64)
    feature_exprs = (
        f"IF(hash(id, '{x}') % 50 = 0, NULL, hash('{x}', id) / 1e6) AS {x}"
        for x in FEATURES
    )
    donors = spark.range(20_000).selectExpr(
        "'' AS block", "id AS donor", *feature_exprs
    )
    index = DonorIndex.build(
        donors.dropna(thresh=2, subset=FEATURES), FEATURES, most_copies=5
    )
    probe_exprs = (
        "donor AS probe",
        "DOUBLE(NULL) AS a",
        "0 AS target",
        "DOUBLE(99 * donor) AS radius",
    )
    probes = donors.where("donor < 100").selectExpr("block", "b", "c", *probe_exprs)

    def route_probes():
        dfs = index.tightest_cells(probes, 5), index.cells_in_reach(
            probes, col("radius") / 4
        )
        routes = [sorted(df.select("probe", "cell").collect()) for df in dfs]
        return routes, ["Join" in get_query_plan(df) for df in dfs]

    routes, uses_join = route_probes()
    assert len(index.levels) > 1 and all(routes) and uses_join == [False, False]
    monkeypatch.setattr(DonorIndex, "_is_small", False)
    assert route_probes() == (routes, [True, True])


def test_rare_missing_value_patterns_share_one_region():
    points = np.random.default_rng(0).normal(size=(3, 131))
    points[range(3), range(3)] = np.nan
    sample = pa.table(
        {"cell": [""] * 131, "donor": np.arange(131), **dict(zip(FEATURES, points))}
    )
    regions = split_into_regions(sample, FEATURES, most_points=64)["regions"]
    assert len(regions) == 3 and regions[-1] == {}
