"""DuckDB SQL equivalents of the queries in ``plans.history``."""

from yescast.plans.shared_sql import union_all
from yescast.schema import HYPERPARAMETERS

COMPLETED_TRIALS_CTE = """
counted AS (
    SELECT *, if(objective IN ('log_loss', 'mean_squared_error'), -score, score) AS gain
    FROM tuning_trials WHERE trial_state = 'COMPLETE' AND isfinite(score)),
best AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, objective) AS n_counted
    FROM counted QUALIFY row_number() OVER (PARTITION BY study_id, objective ORDER BY gain DESC, trial_no) = 1)
"""

BEST_TRIAL_PER_STUDY_SQL = f"""
WITH {COMPLETED_TRIALS_CTE}
SELECT study_id, objective, if(objective IN ('log_loss', 'mean_squared_error'), 'minimize', 'maximize') AS direction,
       n_trials, coalesce(n_counted, 0) AS n_counted, trial_no AS best_trial_no, score AS best_score,
       params.learning_rate, params.max_depth, params.scale_pos_weight
FROM (SELECT study_id, objective, count(*) AS n_trials FROM tuning_trials GROUP BY ALL)
LEFT JOIN best USING (study_id, objective)
"""

BEST_SO_FAR_TRIALS_SQL = f"""
WITH {COMPLETED_TRIALS_CTE}
SELECT trial_id, study_id, objective, trial_no, score,
       lead(trial_no) OVER (PARTITION BY study_id, objective ORDER BY trial_no) AS replaced_by
FROM counted own
WHERE NOT EXISTS (
    SELECT * FROM counted other
    WHERE other.study_id = own.study_id AND other.objective = own.objective
      AND other.trial_no < own.trial_no AND other.gain >= own.gain)
"""

_CORRELATIONS_SQL = union_all(
    f"""SELECT study_id, objective, '{name}' AS parameter_name, count(value) AS n,
               if(n >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT score) FILTER (value IS NOT NULL) > 1,
                  corr(value, score), NULL) AS r
        FROM (SELECT *, if(isfinite(params.{name}), params.{name}, NULL) AS value FROM counted)
        GROUP BY study_id, objective""" for name in HYPERPARAMETERS
)

PARAMETER_SCORE_CORRELATION_SQL = f"""
WITH {COMPLETED_TRIALS_CTE} SELECT * EXCLUDE (r), if(abs(r) < 1e-9, 0, r) AS correlation FROM ({_CORRELATIONS_SQL})
"""

EARLY_STOPPING_ROUNDS_SQL = """
WITH points AS (
    SELECT *, max(aucpr) OVER (PARTITION BY trial_id ORDER BY round_no) AS best_aucpr
    FROM trial_rounds WHERE isfinite(aucpr)),
bests AS (SELECT *, min(round_no) OVER (PARTITION BY trial_id, best_aucpr) AS best_round FROM points),
stops AS (
    SELECT *, min(round_no) FILTER (round_no::BIGINT - best_round >= 100) OVER (PARTITION BY trial_id) AS stop_round
    FROM bests)
SELECT trial_id, max(best_round) FILTER (coalesce(round_no <= stop_round, true)) AS best_round,
       max(best_aucpr) FILTER (coalesce(round_no <= stop_round, true)) AS best_aucpr, stop_round,
       count(*) FILTER (round_no > stop_round) AS n_unneeded
FROM stops GROUP BY trial_id, stop_round
"""

MEDIAN_PRUNING_SQL = """
WITH points AS (
    SELECT *, max(aucpr) OVER (PARTITION BY trial_id ORDER BY round_no) AS best_aucpr
    FROM trial_rounds WHERE isfinite(aucpr)),
pairs AS (
    SELECT own.trial_id, peer.trial_id AS peer_id
    FROM tuning_trials own LEFT JOIN tuning_trials peer
      ON peer.study_id = own.study_id AND peer.objective = own.objective
     AND peer.trial_no < own.trial_no AND peer.trial_state = 'COMPLETE'),
peers AS (SELECT trial_id, count(peer_id) AS n_peers FROM pairs GROUP BY ALL),
peer_values AS (
    SELECT pairs.trial_id, own.round_no, own.best_aucpr, list_sort(list(peer.aucpr)) AS sorted
    FROM pairs JOIN points own USING (trial_id)
    JOIN points peer ON peer.trial_id = pairs.peer_id AND peer.round_no = own.round_no GROUP BY ALL),
prunes AS (
    SELECT trial_id, round_no AS prune_round, best_aucpr,
           (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS peer_median
    FROM peer_values JOIN peers USING (trial_id) WHERE n_peers >= 5 AND best_aucpr < peer_median
    QUALIFY round_no = min(round_no) OVER (PARTITION BY trial_id))
SELECT * FROM peers LEFT JOIN prunes USING (trial_id)
"""
