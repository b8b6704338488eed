"""DuckDB SQL equivalents of the ``trial_logs`` jobs."""

ACCURACY_PER_FOLD = """
SELECT *, avg(accuracy) OVER (PARTITION BY trial_id) AS score FROM (
  SELECT trial_id, fold, count(*) AS fold_rows,
         count(*) FILTER (prediction = CAST(transported AS INT)) AS correct,
         correct / fold_rows AS accuracy
  FROM (SELECT DISTINCT * FROM trial_predictions) JOIN train_passengers USING (row_id)
  GROUP BY 1, 2)
"""

BEST_TRIAL_PER_STUDY = f"""
SELECT study_id, trial_id, model_name, trial_no, params, score,
       count(*) OVER (PARTITION BY study_id) AS finished_trials
FROM tuning_trials JOIN (
  SELECT trial_id, min(score) AS score FROM ({ACCURACY_PER_FOLD}) GROUP BY 1 HAVING count(*) = 5
) USING (trial_id)
QUALIFY row_number() OVER (
  PARTITION BY study_id ORDER BY round(score, 10) DESC, trial_no, trial_id) = 1
"""
