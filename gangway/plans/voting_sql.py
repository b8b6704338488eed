"""DuckDB SQL equivalents of the ``voting`` jobs."""

from collections.abc import Mapping

from gangway.plans.common_sql import (
    SEGMENTS,
    TRAIN,
    cells,
    format_each,
    nan_to_null_sql,
)
from gangway.schema import VOTE_WEIGHTS

_SCORES = nan_to_null_sql("member_scores", [f"p_{member}" for member in VOTE_WEIGHTS])
_LABELLED_CTE = (
    f"labelled AS (SELECT *, {SEGMENTS} FROM {TRAIN} JOIN {_SCORES} USING (row_id))"
)


def _weighted_average_sql(weights: Mapping[str, object]) -> str:
    numerator_terms = (
        f"coalesce(p_{name} * {weight}, 0)" for name, weight in weights.items()
    )
    denominator_terms = (
        f"if(p_{name} IS NULL, 0, {weight})" for name, weight in weights.items()
    )
    return (
        f"({' + '.join(numerator_terms)}) / nullif({' + '.join(denominator_terms)}, 0)"
    )


def _vote_sql(weights: Mapping[str, object]) -> str:
    return f"coalesce({_weighted_average_sql(weights)} > 0.5 + 1e-9, false)"


SOFT_VOTE = f"""
SELECT row_id, {format_each("CAST(p_{0} IS NOT NULL AS INT)", VOTE_WEIGHTS, " + ")} AS members,
       {_weighted_average_sql(VOTE_WEIGHTS)} AS probability, {_vote_sql(VOTE_WEIGHTS)} AS transported
FROM {_SCORES}
"""

SUBMISSION_ROWS = f"""
SELECT passenger_id, {_vote_sql(VOTE_WEIGHTS)} AS transported
FROM test_passengers LEFT JOIN {_SCORES} USING (row_id)
"""

DATASETS_WITH_SCORES = f"""
SELECT coalesce(origin, 'none') AS origin, row_id, passenger_id, label,
       s.row_id IS NOT NULL AS has_scores, {format_each("p_{0}", VOTE_WEIGHTS)}
FROM (SELECT 'train' AS origin, row_id, passenger_id, CAST(transported AS INT) AS label
      FROM train_passengers
      UNION ALL SELECT 'test', row_id, passenger_id, NULL FROM test_passengers)
FULL JOIN {_SCORES} s USING (row_id)
"""

_WEIGHT_EXPRESSIONS = {
    member: f"(w[{i}] / 100)" for i, member in enumerate(VOTE_WEIGHTS, start=1)
}
_WEIGHT_COLUMNS = ", ".join(
    f"{weight} AS w_{name}" for name, weight in _WEIGHT_EXPRESSIONS.items()
)

# Weights are stored as integer hundredths so that steps accumulate no floating-point error.
WEIGHT_SEARCH_STEPS = f"""
WITH RECURSIVE {_LABELLED_CTE},
steps AS (
  SELECT 0 AS round_no, {[round(100 * weight) for weight in VOTE_WEIGHTS.values()]} AS w,
         count(*) FILTER ({_vote_sql(VOTE_WEIGHTS)} = transported) AS correct
  FROM labelled
  UNION ALL
  SELECT round_no + 1, w, hits FROM (
    SELECT round_no, w, correct, move, count(*) FILTER ({_vote_sql(_WEIGHT_EXPRESSIONS)} = transported) AS hits
    FROM (SELECT round_no, correct, move, list_transform(steps.w, lambda weight, i:
                   weight + if(i = move // 2 + 1, if(move % 2 = 0, -25, 25), 0)) AS w
          FROM (SELECT *, unnest(range(10)) AS move FROM steps) steps) JOIN labelled
      ON list_min(w) >= 0 AND list_max(w) <= 200
    GROUP BY 1, 2, 3, 4)
  WHERE round_no < 20 AND hits > correct
  QUALIFY row_number() OVER (ORDER BY hits DESC, move) = 1)
SELECT round_no, {_WEIGHT_COLUMNS}, correct
FROM steps
"""


def _contribution_sql(member: str) -> str:
    vote_without_member = _vote_sql(
        {name: weight for name, weight in VOTE_WEIGHTS.items() if name != member}
    )
    return f"""
SELECT '{member}' AS model_name, count(*) AS scored_rows,
       avg(CAST({_vote_sql({member: 1})} = transported AS INT)) AS accuracy_alone,
       avg(CAST({vote_without_member} = transported AS INT)) AS accuracy_without,
       avg(CAST({_vote_sql(VOTE_WEIGHTS)} = transported AS INT)) AS accuracy_vote,
       count(*) FILTER ({vote_without_member} <> {_vote_sql(VOTE_WEIGHTS)}) AS decisive_rows
FROM labelled"""


MEMBER_CONTRIBUTIONS = (
    f"WITH {_LABELLED_CTE} {' UNION ALL '.join(map(_contribution_sql, VOTE_WEIGHTS))}"
)

ERRORS_PER_SEGMENT = f"""
WITH {_LABELLED_CTE}, voted AS (SELECT *, {_vote_sql(VOTE_WEIGHTS)} AS vote FROM labelled)
SELECT column_name AS feature, value AS level_value,
       count(*) FILTER (vote AND transported) AS true_pos,
       count(*) FILTER (vote AND NOT transported) AS false_pos,
       count(*) FILTER (NOT vote AND NOT transported) AS true_neg,
       count(*) FILTER (NOT vote AND transported) AS false_neg,
       (true_pos + true_neg) / count(*) AS accuracy
FROM {cells("voted", ["home_planet", "destination", "deck", "cabin_part", "age_cat"])}
WHERE value IS NOT NULL GROUP BY 1, 2
"""

PROBABILITY_METRICS = f"""
WITH {_LABELLED_CTE},
models AS (SELECT unnest([{format_each("'{0}'", [*VOTE_WEIGHTS, "vote"])}]) AS model_name),
wide AS (
  SELECT transported, {format_each("p_{0} AS {0}", VOTE_WEIGHTS)},
         round({_weighted_average_sql(VOTE_WEIGHTS)}, 10) AS vote
  FROM labelled),
scored AS (
  SELECT column_name AS model_name, value AS p, transported
  FROM {cells("wide", [*VOTE_WEIGHTS, "vote"], "DOUBLE")} WHERE value IS NOT NULL),
losses AS (
  SELECT model_name, count(*) AS n,
         avg(-ln(greatest(if(transported, p, 1 - p), 1e-15))) AS log_loss
  FROM scored GROUP BY 1),
pairs AS (
  SELECT model_name, avg((sign(yes.p - no.p) + 1) / 2) AS auc
  FROM scored yes JOIN scored no USING (model_name)
  WHERE yes.transported AND NOT no.transported GROUP BY 1),
thresholds AS (
  SELECT model_name, t.p AS best_threshold,
         avg(CAST((s.p > t.p) = s.transported AS INT)) AS best_accuracy
  FROM (SELECT DISTINCT model_name, p FROM scored) t JOIN scored s USING (model_name)
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY best_accuracy DESC, t.p) = 1)
SELECT model_name, coalesce(n, 0) AS scored_rows, auc, log_loss, best_threshold, best_accuracy
FROM models LEFT JOIN losses USING (model_name) LEFT JOIN pairs USING (model_name)
LEFT JOIN thresholds USING (model_name)
"""
