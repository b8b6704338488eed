"""DuckDB SQL equivalents of the ``matrices`` jobs."""

from gangway.plans.common_sql import CABIN_PART, DECK, TEST, TRAIN
from gangway.plans.features_sql import with_all_features
from gangway.plans.imputation_sql import imputed_table_sql

_LABELS = "(SELECT row_id, CAST(transported AS INT) AS label FROM train_passengers)"


def _feature_table_sql(table: str) -> str:
    return f"(SELECT * EXCLUDE (age_cat) FROM {with_all_features(f'({imputed_table_sql(table)})')})"


def _parse_number_sql(column: str) -> str:
    digits = f"replace({column}, '_', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{1,18}}') THEN {digits}::BIGINT END"


def _indicator_sql(column: str, source_expr: str, level: str) -> str:
    seen_in_train = (
        f"EXISTS (SELECT 1 FROM train_passengers WHERE {source_expr} = '{level}')"
    )
    return f"CASE WHEN {column} = '{level}' AND {seen_in_train} THEN 1 ELSE 0 END"


def _matrix_sql(table: str) -> str:
    return f"""
SELECT row_id, {_parse_number_sql("passenger_id")} AS passenger_num, {_parse_number_sql("family_id")} AS family_num,
       * EXCLUDE (row_id, passenger_id, family_id, home_planet, cryo_sleep, cabin, destination, vip,
                  room_service, food_court, shopping_mall, spa, vr_deck, full_name,
                  deck, cabin_part),
       {_indicator_sql("deck", DECK, "E")} AS deck_e,
       {_indicator_sql("deck", DECK, "F")} AS deck_f,
       {_indicator_sql("cabin_part", CABIN_PART, "P")} AS cabin_part_p,
       {_indicator_sql("cabin_part", CABIN_PART, "S")} AS cabin_part_s
FROM {_feature_table_sql(table)}
"""


FEATURE_TABLE = (
    f"SELECT * FROM {_feature_table_sql(TRAIN)} JOIN {_LABELS} USING (row_id)"
)

TRAINING_MATRIX = f"SELECT * FROM ({_matrix_sql(TRAIN)}) JOIN {_LABELS} USING (row_id)"

SCORING_MATRIX = _matrix_sql(TEST)


def _unpivot_matrix_sql(table: str) -> str:
    return f"""
FROM (SELECT CAST(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE) FROM ({_matrix_sql(table)}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))"""


MATRIX_SHIFT = f"""
WITH in_train AS (
  SELECT feature, min(value) AS train_min, avg(value) AS train_mean, max(value) AS train_max
  {_unpivot_matrix_sql(TRAIN)} GROUP BY 1)
SELECT feature, train_min, train_mean, train_max,
       min(value) AS test_min, avg(value) AS test_mean, max(value) AS test_max,
       count(*) FILTER (value < train_min - 0.001 OR value > train_max + 0.001) AS test_outside
FROM in_train LEFT JOIN (SELECT * {_unpivot_matrix_sql(TEST)}) USING (feature)
GROUP BY 1, 2, 3, 4
"""
