"""DuckDB SQL equivalents of the ``spending`` jobs."""

from gangway.plans.common_sql import (
    DECK,
    FAMILY_ID,
    TOTAL_SPENDING,
    TRAIN,
    format_each,
    family_figures,
)
from gangway.schema import SERVICES

SPENDING_PER_FAMILY = family_figures(TRAIN)

SPENDING_PER_PASSENGER = f"""
SELECT passenger_id, count(*) AS records, {format_each("avg({0}) AS mean_{0}_pass", SERVICES)}
FROM {TRAIN} GROUP BY 1
"""

SPENDING_PER_DECK = f"""
SELECT {DECK} AS deck, count(*) AS passengers, {format_each("avg({0}) AS mean_{0}_deck", SERVICES)}
FROM {TRAIN} WHERE cabin IS NOT NULL GROUP BY 1
"""

MEDIAN_SPENDING = f"""
SELECT count(*) AS passengers, min(middle) AS median_spending,
       count(*) FILTER (total > middle) AS rows_above
FROM (SELECT {TOTAL_SPENDING} AS total, median({TOTAL_SPENDING}) OVER () AS middle FROM {TRAIN})
"""

HIGH_SPENDERS = f"""
SELECT *, count(*) OVER family AS family_size,
       sum(total_spending) OVER family AS family_total,
       avg(total_spending) OVER family AS family_mean,
       CASE WHEN deck IS NOT NULL THEN avg(total_spending) OVER (PARTITION BY deck) END AS deck_mean
FROM (SELECT row_id, {FAMILY_ID} AS family_id, {DECK} AS deck, {TOTAL_SPENDING} AS total_spending
      FROM {TRAIN})
WINDOW family AS (PARTITION BY family_id)
QUALIFY total_spending > median(total_spending) OVER ()
"""
