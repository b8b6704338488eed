"""Cabin, group, spending, age and destination features for a passenger dataset.

Every statistic is computed over the dataset it is added to. Four names are easy to misread:

- ``avg_age_per_group`` and ``total_spending_family`` aggregate over all groups or families of the
  same *size*.
- ``cryo_count`` counts a planet's rows with a non-null ``cryo_sleep``, whether true or false.
- ``destination_count_by_home_planet`` counts a destination's rows with any non-null home planet.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from gangway.functions.aggregates import known_mean, known_sum
from gangway.functions.numeric import above_flag, below_flag, known_number, safe_divide
from gangway.operators import Transform
from gangway.operators.encode import OneHot
from gangway.operators.groups import (
    GroupSizeHistogram,
    Statistics,
    category_statistics,
    group_aggregate,
    group_statistics,
)
from gangway.operators.statistics import exact_medians
from gangway.plans import passenger_columns as passenger
from gangway.runtime import run_concurrently
from gangway.schema import ROW_ID, SERVICES
from gangway.sources.tables import read_table

_AGE_INDICATORS = {band: f"age_cat_{band.lower()}" for band in passenger.AGE_BANDS}

CABIN_FEATURES = ("deck", "cabin_part")
GROUP_FEATURES = (
    "passengers_per_cabin",
    "passengers_per_group",
    "avg_age_per_group",
    "family_size",
    "cryo_count",
)
SPENDING_FEATURES = (
    "total_spending",
    "mean_spending_home_planet",
    "mean_spending_destination",
    "total_spending_family",
    "spend_per_family",
    "is_high_spender",
)
SERVICE_FEATURES = tuple(
    template.format(service)
    for template in ("mean_{}_pass", "mean_{}_fam", "mean_{}_deck", "sum_{}_fam")
    for service in SERVICES
)
AGE_FEATURES = ("is_minor", *_AGE_INDICATORS.values())
DESTINATION_FEATURES = ("destination_count_by_home_planet",)
FEATURES = (
    *CABIN_FEATURES,
    *GROUP_FEATURES,
    *SPENDING_FEATURES,
    *SERVICE_FEATURES,
    *AGE_FEATURES,
    *DESTINATION_FEATURES,
)

_FEATURE_DEPENDENCIES = {
    "avg_age_per_group": "passengers_per_group",
    "total_spending_family": "family_size",
    "spend_per_family": "family_size",
}


def aggregate_per_service(
    template: str, agg_func: Callable[[str], Column]
) -> dict[str, Column]:
    """Return one aggregate per service, named by formatting ``template`` with the service."""
    return {template.format(service): agg_func(service) for service in SERVICES}


def family_statistics() -> dict[str, Column]:
    """Return the aggregates for family size and per-service mean and total spending."""
    return {
        "family_size": count("*"),
        **aggregate_per_service("mean_{}_fam", known_mean),
        **aggregate_per_service("sum_{}_fam", known_sum),
    }


def _high_cardinality_statistics() -> list[dict[str, Statistics]]:
    """Return the aggregates for high-cardinality keys. Keys in the same entry share a shuffle."""
    return [
        {"cabin": {"passengers_per_cabin": count("*")}},
        {"group_key": {"passengers_per_group": count("*")}},
        {
            "family_id": family_statistics(),
            "passenger_id": aggregate_per_service("mean_{}_pass", known_mean),
        },
    ]


def _low_cardinality_statistics() -> dict[str, Statistics]:
    """Return the aggregates for low-cardinality keys."""
    return {
        "home_planet": {
            "cryo_count": count("cryo_sleep"),
            "mean_spending_home_planet": avg("total_spending"),
        },
        "destination": {
            "destination_count_by_home_planet": count("home_planet"),
            "mean_spending_destination": avg("total_spending"),
        },
        "deck": aggregate_per_service("mean_{}_deck", known_mean),
    }


def _row_features(family_width: int) -> dict[str, Column]:
    return {
        "family_id": passenger.family_id(family_width),
        "group_key": passenger.group_key(),
        "deck": passenger.deck(),
        "cabin_part": passenger.cabin_part(),
        "total_spending": passenger.total_spending(),
        "is_minor": below_flag("age", 18),
        "age_band": passenger.age_cat(),
    }


def _with_age_indicators(rows: DataFrame) -> DataFrame:
    return OneHot({"age_band": _AGE_INDICATORS}).encode(rows)


def _select_statistics(
    stats_by_key: Mapping[str, Statistics], wanted: Collection[str]
) -> dict[str, Statistics]:
    selected = {
        key: {
            name: statistic for name, statistic in statistics.items() if name in wanted
        }
        for key, statistics in stats_by_key.items()
    }
    return {key: statistics for key, statistics in selected.items() if statistics}


def _high_cardinality_transforms(
    rows: DataFrame, wanted: Collection[str]
) -> list[Transform]:
    """Build transforms that add statistics per cabin, group and family, then per group or family size."""
    shuffle_groups = [
        selected
        for stats_by_key in _high_cardinality_statistics()
        if (selected := _select_statistics(stats_by_key, wanted))
    ]
    sums, pooled_specs = {}, []
    if "avg_age_per_group" in wanted:
        sums |= {"years": known_sum("age"), "ages": count(known_number("age"))}
        mean_age = {"avg_age_per_group": safe_divide("years", "ages")}
        pooled_specs.append(("group_key", "passengers_per_group", mean_age))
    if "total_spending_family" in wanted:
        sums["spent"] = F.sum("total_spending")
        pooled_specs.append(
            ("family_id", "family_size", {"total_spending_family": col("spent")})
        )
    if not pooled_specs:
        return [
            group_statistics(rows, stats_by_key, ROW_ID)
            for stats_by_key in shuffle_groups
        ]
    histogram = GroupSizeHistogram(rows, [key for key, _, _ in pooled_specs], sums)
    return [
        *(
            group_statistics(rows, stats_by_key, ROW_ID, histogram.hot)
            for stats_by_key in shuffle_groups
        ),
        *(histogram.pooled(*spec, ROW_ID) for spec in pooled_specs),
    ]


def _low_cardinality_transforms(
    rows: DataFrame, wanted: Collection[str]
) -> list[Transform]:
    stats_by_key = _select_statistics(_low_cardinality_statistics(), wanted)
    return [category_statistics(rows, stats_by_key, ROW_ID)] if stats_by_key else []


def _median_transforms(rows: DataFrame, wanted: Collection[str]) -> list[Transform]:
    if "is_high_spender" not in wanted:
        return []
    (median,) = exact_medians(rows, ["total_spending"]).values()
    is_high_spender = above_flag("total_spending", median)
    return [lambda df: df.withColumn("is_high_spender", is_high_spender)]


def with_features(
    passengers: DataFrame,
    feature_names: Sequence[str] = FEATURES,
    family_width: int = passenger.FAMILY_WIDTH,
) -> DataFrame:
    """Append the requested features, computing only the statistics they depend on.

    The statistics are prepared concurrently from a few column-pruned scans of ``passengers``,
    which should therefore be a persisted table. The full rows are then shuffled at most three
    times, and most columns are added after the last shuffle.
    """
    if unknown := sorted(set(feature_names) - set(FEATURES)):
        raise ValueError(f"Unknown features: {', '.join(unknown)}")
    wanted = {
        *feature_names,
        *(
            _FEATURE_DEPENDENCIES[name]
            for name in feature_names
            if name in _FEATURE_DEPENDENCIES
        ),
    }
    row_features = _row_features(family_width)
    rows = passengers.withColumns(row_features)
    builders = (
        _high_cardinality_transforms,
        _low_cardinality_transforms,
        _median_transforms,
    )
    transform_lists = run_concurrently(
        rows.sparkSession, (partial(builder, rows, wanted) for builder in builders)
    )
    group_transforms, *other_transform_lists = transform_lists
    for transform in group_transforms:
        # Recompute the row features after each shuffle so they can be pruned from the shuffled data.
        rows = transform(rows).withColumns(row_features)
    rows = reduce(
        DataFrame.transform, chain(*other_transform_lists), _with_age_indicators(rows)
    )
    if "spend_per_family" in wanted:
        rows = rows.withColumn(
            "spend_per_family", safe_divide("total_spending", "family_size")
        )
    return rows.select(*passengers.columns, *feature_names)


def _build_raw_features(
    spark: SparkSession,
    data_dir: str,
    feature_names: Sequence[str],
    *leading_columns: Column,
) -> DataFrame:
    train = read_table(spark, data_dir, "train_passengers")
    return with_features(train, feature_names).select(
        ROW_ID, *leading_columns, *feature_names
    )


def cabin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cabin code into its deck and side."""
    return _build_raw_features(spark, data_dir, CABIN_FEATURES)


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minors and bucket ages into four one-hot encoded bands."""
    return _build_raw_features(spark, data_dir, AGE_FEATURES, passenger.age_cat())


def group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's cabin, group, family and planet counts, and mean age by group size."""
    return _build_raw_features(spark, data_dir, GROUP_FEATURES)


def spending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's total spending and how it compares with other passengers."""
    return _build_raw_features(spark, data_dir, SPENDING_FEATURES)


def attach_spending_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-service means by passenger id, family and deck, and sums by family, for each row."""
    return _build_raw_features(spark, data_dir, SERVICE_FEATURES)


def destination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each passenger, count the rows with the same destination and a non-null home planet."""
    return _build_raw_features(
        spark, data_dir, DESTINATION_FEATURES, col("destination")
    )


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct passenger ids in each travel group."""
    train = read_table(spark, data_dir, "train_passengers")
    ids_df = train.select("passenger_id", passenger.group_key())
    aggregates = {
        "passengers": count("*"),
        "distinct_ids": count_distinct("passenger_id"),
    }
    return group_aggregate(ids_df, "group_key", aggregates)
