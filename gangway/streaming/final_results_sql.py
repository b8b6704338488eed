"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from gangway.plans.common_sql import (
    DECK,
    FAMILY_ID,
    MESSAGES,
    TOTAL_SPENDING,
    TRAIN,
    format_each,
    family_figures,
)
from gangway.plans.trial_logs_sql import ACCURACY_PER_FOLD
from gangway.schema import ATTRIBUTES, CATEGORIES, MEASURES

CURRENT_RECORDS = f"""
SELECT passenger_id, message_id, sent_at, {format_each("{0}", ATTRIBUTES)},
       count(*) OVER (PARTITION BY passenger_id) AS versions
FROM {MESSAGES}
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

CURRENT_FAMILY_SPENDING = family_figures(f"({CURRENT_RECORDS})")

MESSAGE_PLANETS_FROM_FAMILY = f"""
SELECT message_id, family_id, coalesce(home_planet, earliest) AS home_planet,
       home_planet IS NULL AND earliest IS NOT NULL AS was_filled
FROM (SELECT *, {FAMILY_ID} AS family_id, first_value(home_planet IGNORE NULLS) OVER (
               PARTITION BY {FAMILY_ID} ORDER BY sent_at, message_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS earliest
      FROM {MESSAGES})
"""

FEED_QUALITY_PER_HOUR = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_messages,
       count(*) FILTER ({format_each("{0} IS NULL", ATTRIBUTES, " OR ")}) AS incomplete_messages,
       {format_each("count(*) - count({0})", MEASURES, " + ")} AS missing_measures,
       {format_each("count(*) - count({0})", CATEGORIES, " + ")} AS missing_categories
FROM {MESSAGES} GROUP BY 1
"""

_TRAINING_MEAN_TEMPLATE = (
    "(SELECT avg(total) FROM train t WHERE t.{0} = m.{0}) AS mean_spending_{0}"
)

ENRICHED_MESSAGES = f"""
WITH train AS (SELECT *, {DECK} AS deck, {TOTAL_SPENDING} AS total FROM {TRAIN})
SELECT message_id, total AS total_spending,
       CASE WHEN cabin IS NOT NULL THEN (SELECT count(*) FROM train t WHERE t.cabin = m.cabin) END
         AS passengers_per_cabin,
       {format_each(_TRAINING_MEAN_TEMPLATE, ["home_planet", "destination", "deck"])},
       CASE WHEN total > (SELECT median(total) FROM train) THEN 1 ELSE 0 END AS is_high_spender
FROM (SELECT *, {DECK} AS deck, {TOTAL_SPENDING} AS total FROM {MESSAGES}) m
"""

SCORE_PER_TRIAL = f"""
SELECT trial_id, model_name, CAST(sum(fold_rows) AS BIGINT) AS predictions,
       CAST(count(*) AS INT) AS folds, min(score) AS score
FROM ({ACCURACY_PER_FOLD}) JOIN tuning_trials USING (trial_id) GROUP BY 1, 2
"""
