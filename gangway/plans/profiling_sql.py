"""DuckDB SQL equivalents of the exact (non-approximate) ``profiling`` jobs."""

from gangway.plans.common_sql import SEGMENTS, TEST, TRAIN, cells, format_each
from gangway.schema import ATTRIBUTES, CATEGORIES

_DATASETS_CTE = f"""lists AS (
  SELECT *, {SEGMENTS}, 'train' AS origin FROM {TRAIN}
  UNION ALL BY NAME
  SELECT *, {SEGMENTS}, 'test' AS origin FROM {TEST})"""

_LOCATION_COLUMNS = ["home_planet", "destination", "deck", "cabin_part"]

MISSING_PATTERNS = f"""
WITH {_DATASETS_CTE}
SELECT origin,
       concat_ws(',', {format_each("CASE WHEN {0} IS NULL THEN '{0}' END", ATTRIBUTES)}) AS pattern,
       {format_each("CAST({0} IS NULL AS INT)", ATTRIBUTES, " + ")} AS missing_cells,
       count(*) AS passengers, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS row_share
FROM lists GROUP BY 1, 2, 3
"""

LEVEL_COUNTS_PER_DATASET = f"""
WITH {_DATASETS_CTE}
SELECT column_name, value AS level_value,
       count(*) FILTER (origin = 'train') AS train_rows,
       count(*) FILTER (origin = 'test') AS test_rows,
       CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS seen_in
FROM {cells("lists", _LOCATION_COLUMNS)} WHERE value IS NOT NULL GROUP BY 1, 2
"""

LABEL_RATES = f"""
WITH train AS (SELECT *, {SEGMENTS} FROM {TRAIN})
SELECT column_name AS feature, value AS level_value, count(*) AS passengers,
       count(*) FILTER (transported) AS transported_rows, transported_rows / passengers AS rate,
       rate / (SELECT nullif(avg(CAST(transported AS INT)), 0) FROM train) AS lift
FROM {cells("train", [*_LOCATION_COLUMNS, "cryo_sleep", "vip", "age_cat"])}
WHERE value IS NOT NULL GROUP BY 1, 2
"""

COLUMN_MODES = f"""
SELECT column_name, first(value ORDER BY n DESC, value) AS mode_value,
       coalesce(max(n), 0) AS mode_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS known_rows
FROM (SELECT unnest({list(CATEGORIES)}) AS column_name) LEFT JOIN (
  SELECT column_name, value, count(*) AS n FROM {cells("train_passengers", CATEGORIES)}
  WHERE value IS NOT NULL GROUP BY 1, 2) USING (column_name)
GROUP BY 1
"""
