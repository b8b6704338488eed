"""DuckDB reference queries for ``features``, using one plain window function per feature."""

from gangway.plans.common_sql import (
    FAMILY_ID,
    SEGMENTS,
    TOTAL_SPENDING,
    TRAIN,
    format_each,
)
from gangway.schema import SERVICES


def _over_partition(aggregate: str, key: str) -> str:
    return f"CASE WHEN {key} IS NOT NULL THEN {aggregate} OVER (PARTITION BY {key}) END"


def _service_means(key: str, suffix: str) -> str:
    return format_each(
        f"{_over_partition('avg(CAST({0} AS DOUBLE))', key)} AS mean_{{0}}_{suffix}",
        SERVICES,
    )


_AGE_INDICATOR = "CAST(lower(age_cat) IS NOT DISTINCT FROM '{0}' AS INT) AS age_cat_{0}"
_FAMILY_SUM = f"coalesce({_over_partition('sum(CAST({0} AS DOUBLE))', FAMILY_ID)}, 0) AS sum_{{0}}_fam"


def with_all_features(table: str) -> str:
    return f"""(
SELECT * EXCLUDE (group_rows, family_rows, total),
       {_over_partition("count(*)", "cabin")} AS passengers_per_cabin,
       group_rows AS passengers_per_group,
       {_over_partition("avg(CAST(age AS DOUBLE))", "group_rows")} AS avg_age_per_group,
       family_rows AS family_size,
       {_over_partition("count(cryo_sleep)", "home_planet")} AS cryo_count,
       total AS total_spending,
       {_over_partition("avg(total)", "home_planet")} AS mean_spending_home_planet,
       {_over_partition("avg(total)", "destination")} AS mean_spending_destination,
       {_over_partition("sum(total)", "family_rows")} AS total_spending_family,
       total / family_rows AS spend_per_family,
       CAST(total > median(total) OVER () AS INT) AS is_high_spender,
       {_service_means("passenger_id", "pass")},
       {_service_means(FAMILY_ID, "fam")},
       {_service_means("deck", "deck")},
       {format_each(_FAMILY_SUM, SERVICES)},
       CAST(coalesce(age < 18, false) AS INT) AS is_minor,
       {format_each(_AGE_INDICATOR, ["child", "teen", "adult", "senior"])},
       {_over_partition("count(home_planet)", "destination")} AS destination_count_by_home_planet
FROM (SELECT *, {SEGMENTS}, {TOTAL_SPENDING} AS total,
             count(*) OVER (PARTITION BY string_split(passenger_id, '_')[1]) AS group_rows,
             count(*) OVER (PARTITION BY {FAMILY_ID}) AS family_rows
      FROM {table}))"""


_RAW_FEATURES = with_all_features(TRAIN)

CABIN_FEATURES = f"SELECT row_id, deck, cabin_part FROM {_RAW_FEATURES}"

AGE_BANDS = (
    f"SELECT row_id, age_cat, is_minor, COLUMNS('^age_cat_') FROM {_RAW_FEATURES}"
)

GROUP_FEATURES = f"""
SELECT row_id, passengers_per_cabin, passengers_per_group, avg_age_per_group, family_size,
       cryo_count
FROM {_RAW_FEATURES}
"""

SPENDING_FEATURES = f"""
SELECT row_id, total_spending, mean_spending_home_planet, mean_spending_destination,
       total_spending_family, spend_per_family, is_high_spender
FROM {_RAW_FEATURES}
"""

SERVICE_FEATURES = (
    f"SELECT row_id, COLUMNS('^(mean|sum)_.*_(pass|fam|deck)$') FROM {_RAW_FEATURES}"
)

DESTINATION_COUNTS = (
    f"SELECT row_id, destination, destination_count_by_home_planet FROM {_RAW_FEATURES}"
)

GROUP_SIZES = """
SELECT string_split(passenger_id, '_')[1] AS group_key, count(*) AS passengers,
       count(DISTINCT passenger_id) AS distinct_ids
FROM train_passengers GROUP BY 1
"""
