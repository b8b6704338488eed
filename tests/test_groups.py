"""Tests that group statistics and lookup joins stay correct and balanced under data skew."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gangway.operators.groups import category_statistics, group_statistics
from gangway.operators.lookup import Lookup
from gangway.operators.ordering import with_row_index
from gangway.runtime import create_small_df
from gangway.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.helpers import max_partition_rows, get_query_plan, values

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with hot and null keys.

    A third of the rows share one ``family`` key, and half of those share one ``member`` key.
    Another third have null keys.
    """
    configure(HOT_KEY_ROWS, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 10 END AS family",
        "CASE WHEN id % 6 = 0 THEN -1 WHEN id % 3 < 2 THEN id END AS member",
    )


def assert_group_sums(result, **group_keys):
    pdf = result.toPandas()
    assert sorted(pdf.id) == list(range(NUM_ROWS))
    for column, key in group_keys.items():
        expected = pdf.groupby(key).id.transform("sum")
        pd.testing.assert_series_equal(pdf[column], expected, check_names=False)


def test_hot_and_null_keys_do_not_skew_window_partitions(skewed):
    aggregations = {
        "family": {"of_family": F.sum("id")},
        "member": {"of_member": F.sum("id")},
    }
    result = skewed.transform(group_statistics(skewed, aggregations, "id"))
    assert_group_sums(result, of_family="family", of_member="member")
    assert max_partition_rows(result) < NUM_ROWS / 6


def test_lookup_too_large_to_broadcast_is_salted(skewed, configure):
    configure(BROADCAST_BYTES, 1000)
    result = skewed.transform(
        category_statistics(skewed, {"family": {"total": F.sum("id")}}, "id")
    )
    assert "SortMergeJoin" in get_query_plan(result)
    assert_group_sums(result, total="family")
    assert max_partition_rows(result) < NUM_ROWS / 4


def test_small_lookup_avoids_shuffle(skewed):
    result = skewed.transform(
        category_statistics(skewed, {"family": {"total": F.sum("id")}}, "id")
    )
    assert "hashpartitioning" not in get_query_plan(result)
    assert_group_sums(result, total="family")


def test_lookup_size_estimate_includes_string_length(spark, configure):
    configure(BROADCAST_BYTES, 1000)
    short_df, long_df = (
        create_small_df(spark, [("x" * n,)], "key string") for n in (10, 2000)
    )
    assert Lookup(short_df, ["key"]).is_small
    assert not Lookup(long_df, ["key"]).is_small


@pytest.mark.parametrize(
    ("how", "rows"), [("left_semi", NUM_ROWS // 3), ("left_anti", 2 * NUM_ROWS // 3)]
)
def test_salted_join_does_not_duplicate_or_drop_rows(
    spark, skewed, configure, how, rows
):
    configure(BROADCAST_BYTES, 0)
    int_keys_df = create_small_df(spark, [(-1,)], "family int")
    assert Lookup(int_keys_df, ["family"]).join(skewed, ["id"], how).count() == rows


def test_row_index_is_consecutive_across_partitions(skewed):
    indexed_df = with_row_index(skewed, [desc("id")], "position")
    assert values(indexed_df, "position") == list(reversed(range(NUM_ROWS)))
    assert max_partition_rows(indexed_df) < NUM_ROWS / 4
    assert with_row_index(skewed.where("id < 0"), ["id"], "position").isEmpty()
