"""DuckDB SQL equivalents of the queries in ``plans.scoring``."""

from yescast.plans.shared_sql import (
    CREATOR_SCORES_CTES,
    SERVED_MODEL_CTE,
    UPLOADS_CTES,
    scores,
    tier_sql,
)

SCORE_UPLOADS_JOB_SQL = f"""
WITH RECURSIVE {UPLOADS_CTES}, {CREATOR_SCORES_CTES}
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY rate DESC, channel_id) AS rank_no,
       channel_id, rate AS predicted_rate, {tier_sql("rate")} AS segment
FROM cells JOIN scores ON field_value = channel_id WHERE column_name = 'channel_id' AND is_first
"""

SCORE_LISTS_ISOTONIC_JOB_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES},
neighbours AS (
    SELECT channel_id, rate AS raw_rate, list_filter(knots, lambda knot: knot.score <= rate)[-1] AS below,
           list_filter(knots, lambda knot: knot.score > rate)[1] AS above
    FROM scores, served),
calibrated AS (
    SELECT channel_id, raw_rate,
           coalesce(below.rate + (above.rate - below.rate) * (raw_rate - below.score) / (above.score - below.score),
                    below.rate, above.rate, raw_rate) AS predicted_rate
    FROM neighbours)
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY raw_rate DESC, entry_id) AS rank_no, entry_id,
       channel_id, raw_rate, predicted_rate, {tier_sql("predicted_rate")} AS segment
FROM (SELECT DISTINCT * FROM list_entries) JOIN calibrated USING (channel_id)
"""

SCORE_ALL_CREATORS_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES}
SELECT row_number() OVER (ORDER BY rate DESC, channel_id) AS rank_no, channel_id, rate AS predicted_rate,
       (rate > 0.5)::INT AS predicted_accept, {tier_sql("rate")} AS segment
FROM scores WHERE channel_id IS NOT NULL
"""

SCORE_CALIBRATED_CLASSIFIER_SQL = f"""
WITH RECURSIVE {SERVED_MODEL_CTE},
members AS (SELECT * FROM stored_models WHERE kind = 'FOLD' AND slope IS NOT NULL AND intercept IS NOT NULL),
{scores("creator_features", "(FROM served UNION ALL FROM members)")},
calibrated AS (
    SELECT row_no, avg(1 / (1 + exp(-(slope * rate + intercept)))) AS mean
    FROM scores JOIN members USING (model_id) GROUP BY ALL)
SELECT channel_id, rate AS raw_rate, coalesce(mean, rate) AS predicted_rate, {tier_sql("predicted_rate")} AS segment
FROM scores SEMI JOIN served USING (model_id) LEFT JOIN calibrated USING (row_no) WHERE channel_id IS NOT NULL
"""

CAMPAIGN_SHORTLISTS_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES}
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY rate DESC, channel_id)::INT AS rank_no,
       channel_id, rate AS predicted_rate, {tier_sql("rate")} AS segment,
       count(*) OVER (PARTITION BY campaign_id) AS n_scored
FROM (SELECT DISTINCT campaign_id, channel_id FROM sponsorships WHERE campaign_id IS NOT NULL)
JOIN channel_rates USING (channel_id) QUALIFY rank_no <= 20
"""

CAMPAIGN_TIER_OUTCOMES_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES},
sent AS (
    SELECT application_id, campaign_id, channel_id, bool_or(lower(trim(status, ' ')) = 'accepted') AS is_accepted
    FROM sponsorships WHERE campaign_id IS NOT NULL AND channel_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, {tier_sql("rate")} AS segment, count(*) AS n_invitations,
       count(*) FILTER (is_accepted) AS n_accepted, sum(rate) AS expected_accepts
FROM sent LEFT JOIN channel_rates USING (channel_id) GROUP BY ALL
"""

LIST_TIER_SUMMARY_SQL = f"""
WITH RECURSIVE {CREATOR_SCORES_CTES}
SELECT list_id, count(channel_id) AS n_channels,
       {", ".join(f"count(*) FILTER ({tier_sql('rate')} = 'Tier_{n}') AS n_tier_{n}" for n in (1, 2, 3, 4))},
       count(channel_id) FILTER (rate IS NULL) AS n_unscored, coalesce(sum(rate), 0) AS expected_accepts
FROM (SELECT DISTINCT list_id, channel_id FROM list_entries) LEFT JOIN channel_rates USING (channel_id) GROUP BY ALL
"""

COMPARE_MODEL_TIERS_SQL = f"""
WITH RECURSIVE {SERVED_MODEL_CTE}, {scores("creator_features", "(FROM stored_models WHERE kind = 'CLASSIFIER')")}
SELECT older.model_id AS old_model_id, {tier_sql("older.rate")} AS old_segment, {tier_sql("newer.rate")} AS new_segment,
       count(*) AS n_rows, avg(older.rate) AS mean_old_rate, avg(newer.rate) AS mean_new_rate
FROM (FROM scores ANTI JOIN served USING (model_id)) older
JOIN (FROM scores SEMI JOIN served USING (model_id)) newer USING (row_no) GROUP BY ALL
"""
