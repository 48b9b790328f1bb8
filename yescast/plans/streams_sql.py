"""DuckDB batch queries that reproduce the final output tables of ``plans.streams``."""

from yescast.plans.evaluation_sql import CLASSIFIER_SCORES_SQL
from yescast.plans.history_sql import COMPLETED_TRIALS_CTE
from yescast.plans.scoring_sql import SCORE_UPLOADS_JOB_SQL
from yescast.plans.shared_sql import (
    CREATOR_SCORES_CTES,
    SERVED_MODEL_CTE,
    REPLACE_NAN_CLAUSE,
    scores,
    tier_sql,
)
from yescast.plans.warehouse_sql import column_counts
from yescast.schema import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES

STREAM_SCORE_UPLOADS_JOB_SQL = SCORE_UPLOADS_JOB_SQL

STREAM_SCORE_ENTRIES_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES}
SELECT entry_id, list_id, channel_id, rate AS predicted_rate, {tier_sql("rate")} AS segment
FROM (SELECT DISTINCT * FROM list_entries) JOIN scores USING (channel_id)
"""

STREAM_DAILY_TIER_COUNTS_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES}
SELECT status_at::DATE AS invite_date, {tier_sql("rate")} AS segment, count(*) AS n_invitations,
       sum(rate) AS expected_accepts
FROM (SELECT DISTINCT application_id, channel_id, status_at FROM sponsorships
      WHERE status_at IS NOT NULL AND translate(trim(status, ' '), 'INVTED', 'invted') = 'invited')
LEFT JOIN channel_rates USING (channel_id) GROUP BY ALL
"""

STREAM_BEST_TRIAL_SQL = f"WITH {COMPLETED_TRIALS_CTE} SELECT study_id, objective, n_counted, trial_id, trial_no, score FROM best"

LATEST_FIRST_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "refreshed_at",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        *FLAG_FEATURES,
    )
)

STREAM_CURRENT_FEATURES_SQL = f"""
SELECT * FROM (SELECT * {REPLACE_NAN_CLAUSE} FROM creator_features WHERE channel_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY {LATEST_FIRST_ORDER}) = 1
"""

SCORE_CURRENT_FEATURES_JOB_SQL = f"""
WITH RECURSIVE newest AS ({STREAM_CURRENT_FEATURES_SQL}), {SERVED_MODEL_CTE}, {scores("newest", "served")}
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY rate DESC, entry_id) AS rank_no, entry_id,
       channel_id, refreshed_at, rate AS predicted_rate, {tier_sql("rate")} AS segment
FROM (SELECT DISTINCT * FROM list_entries) JOIN scores USING (channel_id)
"""

STREAM_CLASSIFIER_SCORES_SQL = (
    f"""SELECT *, "precision" > 0.1 AS passes_gate FROM ({CLASSIFIER_SCORES_SQL})"""
)

STREAM_LOAD_PROFILE_SQL = f"""
SELECT grp AS load_date, column_name, n, n_empty, n_empty > 0.95 * n AS is_mostly_empty
FROM ({column_counts("sponsorships", "loaded_at::DATE")}) WHERE column_name != 'loaded_at'
"""
