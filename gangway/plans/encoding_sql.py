"""DuckDB reference queries for ``encoding``."""

from gangway.plans.common_sql import CABIN_PART, DECK, cells, format_each
from gangway.schema import CATEGORIES

_CABIN_COLUMNS = ("deck", "cabin_part")

_LEVELS = """(SELECT coalesce(list(DISTINCT {0} ORDER BY {0}), []) FROM train
              WHERE {0} IS NOT NULL) AS {0}_levels"""
_BITS = """coalesce(array_to_string(list_transform({0}_levels,
           lambda level: CASE WHEN level = {0} THEN '1' ELSE '0' END), ''), '') AS {0}_bits"""
_UNSEEN = "({0} IS NOT NULL AND NOT list_contains({0}_levels, {0}))"


def _one_hot_sql(table: str, extra_columns: str = "") -> str:
    return f"""
WITH train AS (SELECT {DECK} AS deck, {CABIN_PART} AS cabin_part FROM train_passengers)
SELECT row_id, {format_each(_BITS, _CABIN_COLUMNS)} {extra_columns}
FROM (SELECT row_id, {DECK} AS deck, {CABIN_PART} AS cabin_part, {format_each(_LEVELS, _CABIN_COLUMNS)}
      FROM {table})
"""


OBSERVED_LEVEL_BITS = _one_hot_sql("train_passengers")

TEST_SET_BITS_FROM_TRAINING_LEVELS = _one_hot_sql(
    "test_passengers", f", {format_each(_UNSEEN, _CABIN_COLUMNS, ' OR ')} AS has_unseen"
)

SPARSE_INDICATORS = f"""
SELECT row_id, column_name,
       dense_rank() OVER (ORDER BY list_position({list(CATEGORIES)}, column_name), value) - 1
         AS indicator_index,
       column_name || '_' || CASE WHEN column_name NOT IN ('cryo_sleep', 'vip') THEN value
                                  WHEN value = 'true' THEN 'True' ELSE 'False' END AS indicator_name
FROM {cells("train_passengers", CATEGORIES)} WHERE value IS NOT NULL
"""
