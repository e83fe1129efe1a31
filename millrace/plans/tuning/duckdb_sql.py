"""DuckDB SQL equivalents of the tuning queries."""

_TRIALS = """
lines AS (
    SELECT *, TRY_CAST(regexp_extract(log_text, 'validation-rmse:([0-9.]+)', 1) AS DOUBLE) AS rmse
    FROM (SELECT DISTINCT ON (log_id) * FROM trial_logs)),
trials AS (
    SELECT model_name, run_id, trial_no, count(*) AS line_count, count(rmse) AS report_count,
        min(rmse) AS lowest_rmse,
        last(rmse ORDER BY logged_at, log_id) FILTER (rmse IS NOT NULL) AS final_rmse,
        max(logged_at) AS finished_at
    FROM lines GROUP BY ALL)"""

TRIAL_METRICS = f"WITH {_TRIALS} SELECT * EXCLUDE (finished_at) FROM trials"

BEST_TRIALS = f"""
WITH {_TRIALS}
SELECT model_name, run_id, count(*) AS trial_count, count(final_rmse) AS scored_trials,
    first(trial_no ORDER BY final_rmse, trial_no) FILTER (final_rmse IS NOT NULL) AS best_trial_no,
    min(final_rmse) AS best_rmse, max(finished_at) AS finished_at
FROM trials GROUP BY ALL
"""
