"""DuckDB reference queries for ``imputation``, using a brute-force comparison of all row pairs."""

from gangway.plans.common_sql import FAMILY_ID, TEST, TRAIN, cells, format_each
from gangway.schema import ATTRIBUTES, CATEGORIES, MEASURES

_SQUARED_DISTANCE = format_each(
    "coalesce((r.{0} - d.{0}) * (r.{0} - d.{0}), 0)", MEASURES, " + "
)
_SHARED_AXIS_COUNT = format_each(
    "CAST(r.{0} - d.{0} IS NOT NULL AS INT)", MEASURES, " + "
)
_MEASURE_NULL_COUNT = format_each("CAST({0} IS NULL AS INT)", MEASURES, " + ")


def _nearest_donors_sql(
    target_table: str, donor_table: str, k: int = 5, condition: str = "true"
) -> str:
    return f"""(
SELECT r.row_id, r.column_name, d.row_id AS donor_row_id, d.value AS donor_value,
       ({_SQUARED_DISTANCE}) / ({_SHARED_AXIS_COUNT}) AS mean_square,
       row_number() OVER (PARTITION BY r.row_id, r.column_name
                          ORDER BY mean_square, d.row_id) AS donor_rank
FROM {cells(target_table, MEASURES, "DOUBLE")} r JOIN {cells(donor_table, MEASURES, "DOUBLE")} d
  ON r.column_name = d.column_name AND {condition}
WHERE r.value IS NULL AND d.value IS NOT NULL AND {_SHARED_AXIS_COUNT} > 0
QUALIFY donor_rank <= {k})"""


def _with_neighbour_means(
    target_table: str, donor_table: str, condition: str = "true"
) -> str:
    means_sql = format_each(
        "avg(donor_value) FILTER (column_name = '{0}') AS near_{0}", MEASURES
    )
    donors_sql = _nearest_donors_sql(target_table, donor_table, condition=condition)
    return f"{target_table} LEFT JOIN (SELECT row_id, {means_sql} FROM {donors_sql} GROUP BY 1) USING (row_id)"


def _imputed_measures_sql(sql_type: str = "DOUBLE") -> str:
    imputed_sql = "coalesce({0}, near_{0}, (SELECT avg({0}) FROM train))"
    return format_each(f"CAST({imputed_sql} AS {sql_type}) AS {{0}}", MEASURES)


def _imputed_categories_sql(donor_table: str) -> str:
    non_null_sql = f"SELECT {{0}} FROM {donor_table} WHERE {{0}} IS NOT NULL"
    mode_sql = f"({non_null_sql} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return format_each(f"coalesce({{0}}, {mode_sql}) AS {{0}}", CATEGORIES)


_FAMILY_IMPUTED = f"""
SELECT * REPLACE (coalesce(home_planet, first_value(home_planet IGNORE NULLS) OVER family)
                  AS home_planet),
       {FAMILY_ID} AS family_id, home_planet AS raw_planet
FROM train
WINDOW family AS (PARTITION BY {FAMILY_ID} ORDER BY row_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def imputed_table_sql(table: str) -> str:
    return f"""
WITH train AS {table}, by_family AS ({_FAMILY_IMPUTED})
SELECT row_id, passenger_id, family_id, {format_each("{0}", ATTRIBUTES)} FROM (
  SELECT row_id, passenger_id, family_id,
         {_imputed_measures_sql("FLOAT")}, {_imputed_categories_sql("by_family")}
  FROM {_with_neighbour_means("by_family", "train")})
"""


IMPUTED_TRAINING_SET = imputed_table_sql(TRAIN)

KNOWN_PLANETS_PER_FAMILY = f"""
SELECT family_id, coalesce(string_agg(home_planet, '|' ORDER BY first_seen), '') AS planets,
       count(home_planet) AS planet_count,
       CAST(coalesce(sum(n) FILTER (home_planet IS NULL), 0) AS BIGINT) AS missing_rows
FROM (SELECT {FAMILY_ID} AS family_id, home_planet, min(row_id) AS first_seen, count(*) AS n
      FROM train_passengers GROUP BY 1, 2)
GROUP BY 1
"""

PLANETS_FROM_FAMILY = f"""
WITH train AS {TRAIN}
SELECT row_id, family_id, home_planet, home_planet IS DISTINCT FROM raw_planet AS was_filled
FROM ({_FAMILY_IMPUTED})
"""

NEAREST_DONORS = f"""
WITH train AS {TRAIN}
SELECT row_id, column_name, CAST(donor_rank AS INT) AS donor_rank, donor_row_id,
       sqrt(6 * mean_square) AS distance, donor_value
FROM {_nearest_donors_sql("train", "train")}
"""

MEASURES_FROM_NEIGHBOURS = f"""
WITH train AS {TRAIN}
SELECT row_id, {_imputed_measures_sql()}, {_MEASURE_NULL_COUNT} AS filled_cells
FROM {_with_neighbour_means("train", "train")}
"""

_SAME_BLOCK = format_each(
    "r.{0} IS NOT DISTINCT FROM d.{0}",
    ["home_planet", "destination", "cryo_sleep"],
    " AND ",
)
MEASURES_FROM_BLOCK = f"""
WITH train AS {TRAIN}
SELECT row_id, {_imputed_measures_sql()},
       {format_each("CAST(coalesce({0}, near_{0}) IS NULL AS INT)", MEASURES, " + ")} AS fallback_cells
FROM {_with_neighbour_means("train", "train", _SAME_BLOCK)}
"""

MEASURES_FROM_MEDIANS = f"""
SELECT row_id, {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", MEASURES)},
       {_MEASURE_NULL_COUNT} AS filled_cells
FROM {TRAIN}
"""

CATEGORIES_FROM_MODES = f"""
SELECT row_id, {_imputed_categories_sql("train_passengers")},
       {format_each("CAST({0} IS NULL AS INT)", CATEGORIES, " + ")} AS filled_cells
FROM train_passengers
"""

TEST_SET_IMPUTED_FROM_TRAINING = f"""
WITH train AS {TRAIN}, test AS {TEST}
SELECT row_id, {format_each("{0}", ATTRIBUTES)} FROM (
  SELECT row_id, {_imputed_measures_sql()}, {_imputed_categories_sql("train")}
  FROM {_with_neighbour_means("test", "train")})
"""

_MEASURE_CELL = """
SELECT '{0}' AS column_name, coalesce({0}, near_{0}, avg({0}) OVER ()) AS value,
       CASE WHEN {0} IS NOT NULL THEN 'known' WHEN near_{0} IS NOT NULL THEN 'neighbours'
            ELSE 'column_mean' END AS filled_by
FROM near"""
CELLS_PER_IMPUTATION_STAGE = f"""
WITH train AS {TRAIN}, by_family AS ({_FAMILY_IMPUTED}),
near AS MATERIALIZED (SELECT * FROM {_with_neighbour_means("train", "train")}),
filled AS (
  {format_each(_MEASURE_CELL, MEASURES, " UNION ALL ")}
  UNION ALL
  SELECT column_name, NULL,
         CASE WHEN value IS NULL THEN 'mode'
              WHEN column_name = 'home_planet' AND raw_planet IS NULL THEN 'family'
              ELSE 'known' END
  FROM {cells("by_family", CATEGORIES)})
SELECT column_name, filled_by, count(*) AS cells,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM filled GROUP BY 1, 2
"""

_MASKED = ", ".join(
    f"CASE WHEN (row_id % 60 + 60) % 60 <> {index} THEN {column} END AS {column}"
    for index, column in enumerate(MEASURES)
)
ERROR_PER_NEIGHBOUR_COUNT = f"""
WITH train AS {TRAIN}, masked AS (SELECT row_id, {_MASKED} FROM train),
masked_cells AS (
  SELECT *, avg(value) OVER (PARTITION BY column_name) AS column_mean
  FROM {cells("masked", MEASURES, "DOUBLE")}),
hidden AS (
  SELECT row_id, column_name, t.value AS truth, column_mean, unnest([0, 1, 3, 5, 10]) AS k
  FROM {cells("train", MEASURES, "DOUBLE")} t JOIN masked_cells m USING (row_id, column_name)
  WHERE t.value IS NOT NULL AND m.value IS NULL),
errors AS (
  SELECT h.column_name, k, coalesce(avg(donor_value), column_mean) - truth AS error
  FROM hidden h LEFT JOIN {_nearest_donors_sql("masked", "masked", k=10)} d
    ON h.row_id = d.row_id AND h.column_name = d.column_name AND donor_rank <= k
  GROUP BY h.row_id, h.column_name, k, truth, column_mean)
SELECT column_name, k, count(*) AS hidden_cells,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY 1, 2
"""
