"""DuckDB reference queries for ``corrections``, each a full recomputation from the inputs."""

from gangway.plans.common_sql import (
    MESSAGES,
    TEST,
    TRAIN,
    format_each,
    family_figures,
    nan_to_null_sql,
)
from gangway.schema import ATTRIBUTES

_LATEST_NON_NULL = (
    "last({0} ORDER BY patched_at, patch_id) FILTER ({0} IS NOT NULL) AS {0}"
)

PATCHED_TABLE = f"""
SELECT row_id, passenger_id, {format_each("coalesce(p.{0}, t.{0}) AS {0}", ATTRIBUTES)}, transported,
       coalesce(patches, 0) AS patches
FROM {TRAIN} t LEFT JOIN (
  SELECT row_id, count(DISTINCT patch_id) AS patches, {format_each(_LATEST_NON_NULL, ATTRIBUTES)}
  FROM {nan_to_null_sql("passenger_patches")} GROUP BY 1) p USING (row_id)
"""

PATCHED_FAMILY_SPENDING = family_figures(f"({PATCHED_TABLE})")

_CHANGED = format_each(
    "coalesce(m.{0}, s.{0}) IS DISTINCT FROM s.{0}", ATTRIBUTES, " OR "
)

TEST_SET_MERGED_WITH_FEED = f"""
WITH stored AS (
  SELECT * FROM {TEST}
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY row_id DESC) = 1),
incoming AS (
  SELECT * FROM {MESSAGES}
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC, message_id DESC) = 1)
SELECT passenger_id, {format_each("coalesce(m.{0}, s.{0}) AS {0}", ATTRIBUTES)},
       CASE WHEN s.row_id IS NULL THEN 'inserted' WHEN {_CHANGED} THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored s FULL JOIN incoming m USING (passenger_id)
"""
