"""DuckDB SQL reference implementations of the queries in ``plans.evaluation``."""

from yescast.plans.shared_sql import (
    LABELLED_CTE,
    SERVED_MODEL_CTE,
    TRAINING_ROWS_CTE,
    null_if_nan,
    safe_divide,
    scores,
    tier_sql,
)


def f_beta(beta: str) -> str:
    return safe_divide(
        f"(1 + {beta} ^ 2) * tp", f"(1 + {beta} ^ 2) * tp + {beta} ^ 2 * fn + fp"
    )


def _curve_sql(table: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, prediction AS threshold, sum(is_accept) AS accepts,
           sum(sum(is_accept)) OVER from_top::BIGINT AS tp, sum(sum(1 - is_accept)) OVER from_top::BIGINT AS fp,
           sum(sum(is_accept)) OVER (PARTITION BY {group_cols})::BIGINT - tp AS fn
    FROM {table} GROUP BY {group_cols}, prediction WINDOW from_top AS (PARTITION BY {group_cols} ORDER BY prediction DESC)"""


def _average_precision_sql(table: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, count(*) AS n_thresholds,
           {safe_divide("sum(accepts * tp / (tp + fp))", "sum(accepts)")} AS average_precision
    FROM ({_curve_sql(table, group_cols)}) GROUP BY ALL"""


def quality(table: str, group_cols: str) -> str:
    """Build a query for per-group counts and metrics from a table with is_accept and prediction columns."""
    return f"""
    SELECT *, {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall
    FROM (
        SELECT {group_cols}, count(*) AS n, sum(is_accept)::BIGINT AS n_accepts,
               count(*) FILTER (is_accept = 1 AND prediction > 0.5) AS tp,
               count(*) FILTER (is_accept = 0 AND prediction > 0.5) AS fp,
               count(*) FILTER (is_accept = 1 AND prediction <= 0.5) AS fn,
               count(*) FILTER (is_accept = 0 AND prediction <= 0.5) AS tn,
               sqrt(avg((is_accept - prediction) ^ 2)) AS rmse,
               CASE WHEN min(is_accept) = max(is_accept) THEN bool_and(is_accept = prediction)::DOUBLE
                    ELSE 1 - avg((is_accept - prediction) ^ 2) / var_pop(is_accept) END AS r2,
               avg(-ln(least(greatest(if(is_accept = 1, prediction, 1 - prediction), 1e-15), 1 - 1e-15))) AS log_loss
        FROM {table} GROUP BY {group_cols})"""


ASSIGN_TIERS_SQL = f"""
SELECT candidate_id,
       row_number() OVER (PARTITION BY candidate_id ORDER BY rate DESC NULLS LAST, application_id) AS rank_no,
       application_id, rate AS predicted_rate, {tier_sql("rate")} AS segment
FROM (SELECT *, {null_if_nan("prediction")} AS rate FROM holdout_predictions)
"""

CLASSIFIER_SCORES_SQL = f"""
WITH {LABELLED_CTE}
SELECT candidate_id, tp, fp, fn, tn, "precision", recall, {f_beta("2")} AS f_beta
FROM ({quality("labelled", "candidate_id")})
"""

REGRESSOR_SCORES_SQL = f"""
WITH {LABELLED_CTE} SELECT candidate_id, n, rmse, r2, log_loss FROM ({quality("labelled", "candidate_id")})
"""

OBJECTIVE_SCORES_SQL = f"""
WITH {LABELLED_CTE},
judged AS (
    SELECT candidate_id, model_type, is_accept,
           if(model_type = 'CLASSIFIER', (prediction > 0.5)::DOUBLE, prediction) AS prediction
    FROM labelled JOIN candidate_models USING (candidate_id)),
pairs AS (
    SELECT candidate_id, unnest(map_entries(if(
        model_type = 'CLASSIFIER',
        MAP {{'average_precision_score': average_precision, 'f1_score': {f_beta("1")},
              'recall_score': {f_beta("2")}, 'precision_score': {f_beta("0.5")}}},
        MAP {{'average_precision_score': average_precision, 'mean_squared_error': rmse, 'log_loss': log_loss}}
    ))) AS pair
    FROM ({quality("judged", "candidate_id, model_type")})
    JOIN ({_average_precision_sql("judged", "candidate_id")}) USING (candidate_id))
SELECT candidate_id, pair.key AS objective,
       if(pair.key IN ('log_loss', 'mean_squared_error'), 'minimize', 'maximize') AS direction, pair.value AS score
FROM pairs
"""

AVERAGE_PRECISION_SQL = f"""
WITH {LABELLED_CTE}
SELECT candidate_id, n, n_accepts, n_thresholds, average_precision
FROM ({quality("labelled", "candidate_id")}) JOIN ({_average_precision_sql("labelled", "candidate_id")}) USING (candidate_id)
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {LABELLED_CTE}
SELECT candidate_id, threshold, tp, fp, tp / (tp + fp) AS "precision", {safe_divide("tp", "tp + fn")} AS recall
FROM ({_curve_sql("labelled", "candidate_id")})
"""

BEST_THRESHOLDS_SQL = f"""
WITH {LABELLED_CTE},
betas(objective, beta) AS (VALUES ('precision_score', 0.5), ('f1_score', 1), ('recall_score', 2)),
near_best AS (
    SELECT candidate_id, objective, threshold, tp, fp, fn, {f_beta("beta")} AS score
    FROM ({_curve_sql("labelled", "candidate_id")}), betas
    QUALIFY score >= max(score) OVER (PARTITION BY candidate_id, objective) - 1e-12)
SELECT * FROM near_best QUALIFY threshold = max(threshold) OVER (PARTITION BY candidate_id, objective)
"""

SCORES_BY_COUNTRY_BUCKET_SQL = f"""
WITH {LABELLED_CTE},
frequent AS (
    SELECT country FROM invitations WHERE country IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, country LIMIT 10),
located AS (
    SELECT labelled.*, if(country IS NULL OR country IN (FROM frequent), country, 'Other') AS country_bucket
    FROM labelled
    LEFT JOIN (SELECT application_id, min(country) AS country FROM invitations GROUP BY ALL) USING (application_id))
SELECT candidate_id, country_bucket, n, n_accepts, "precision", recall, rmse
FROM ({quality("located", "candidate_id, country_bucket")})
"""

TIER_RELIABILITY_SQL = f"""
WITH {LABELLED_CTE}
SELECT candidate_id, {tier_sql("prediction")} AS segment, count(*) AS n, sum(is_accept)::BIGINT AS n_accepts,
       avg(prediction) AS mean_prediction, avg(is_accept) AS observed_rate
FROM labelled GROUP BY ALL
"""

SELECT_AND_PUBLISH_MODELS_SQL = f"""
WITH {LABELLED_CTE},
judged AS (
    SELECT candidate_models.*, model_type = 'CLASSIFIER' AS is_classifier,
           if(is_classifier, q."precision", NULL) AS "precision", if(is_classifier, NULL, q.r2) AS r2,
           if(is_classifier, NULL, q.log_loss) AS log_loss
    FROM candidate_models LEFT JOIN ({quality("labelled", "candidate_id")}) q USING (candidate_id)),
decided AS (
    SELECT *, coalesce("precision" > 0.1,
                       r2 > 0 AND log_loss <= min(log_loss) FILTER (r2 > 0) OVER (PARTITION BY run_id) + 1e-9,
                       false) AS selected
    FROM judged)
SELECT candidate_id, run_id, "precision", r2, log_loss, selected,
       if(selected, if(is_classifier, 'classifier', 'regressor') || '_model_' || objective
                    || strftime(finished_at, '_%Y%m%d_%H%M'), NULL) AS artifact_name,
       NOT bool_or(selected) OVER (PARTITION BY run_id) AS run_failed
FROM decided
"""

BACKTEST_STORED_MODELS_SQL = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE}, {scores("training_rows", "stored_models")},
judged AS MATERIALIZED (SELECT model_id, is_accept, rate AS prediction FROM scores)
SELECT model_id, n, "precision", recall, rmse, log_loss, average_precision
FROM ({quality("judged", "model_id")}) JOIN ({_average_precision_sql("judged", "model_id")}) USING (model_id)
"""

STAGED_VALIDATION_CURVE_SQL = f"""
WITH RECURSIVE {TRAINING_ROWS_CTE}, {SERVED_MODEL_CTE}, {scores("training_rows", "served")},
judged AS MATERIALIZED (
    SELECT is_accept, row_number() OVER so_far::INT AS n_trees,
           1 / (1 + exp(-(base_margin + sum(leaf_value) OVER so_far))) AS prediction
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN served USING (model_id)
    JOIN numbered USING (row_no)
    WHERE input_no = -1 WINDOW so_far AS (PARTITION BY row_no ORDER BY tree_no)),
stages AS (
    SELECT n_trees, average_precision, log_loss
    FROM ({quality("judged", "n_trees")}) JOIN ({_average_precision_sql("judged", "n_trees")}) USING (n_trees))
SELECT *, n_trees = (SELECT min(n_trees) FROM stages
                     WHERE average_precision >= (SELECT max(average_precision) FROM stages) - 1e-9) AS is_best
FROM stages
"""

MONITOR_SERVED_MODELS_JOB_SQL = f"""
WITH RECURSIVE decided AS (SELECT * FROM invitations WHERE is_accept IN (0, 1)),
classifiers AS (SELECT * FROM stored_models WHERE kind = 'CLASSIFIER'), {scores("decided", "classifiers")},
sent AS (
    SELECT application_id, min(status_at) AS sent_at FROM sponsorships
    WHERE translate(trim(status, ' '), 'INVTED', 'invted') = 'invited' GROUP BY ALL),
in_service AS (
    SELECT row_no, is_accept, date_trunc('month', sent_at)::DATE AS invite_month,
           (SELECT model_id FROM classifiers WHERE saved_at <= sent_at
            ORDER BY saved_at DESC, model_id DESC LIMIT 1) AS model_id
    FROM numbered LEFT JOIN sent USING (application_id)),
months AS (
    SELECT model_id, invite_month, count(*) AS n, sum(is_accept)::BIGINT AS n_accepts, sum(rate) AS expected_accepts,
           count_if(rate > 0.5 AND is_accept = 1) AS tp, count_if(rate > 0.5) AS n_positive
    FROM in_service LEFT JOIN (SELECT row_no, model_id, rate FROM scores) USING (row_no, model_id) GROUP BY ALL)
SELECT model_id, invite_month, n, n_accepts, expected_accepts,
       if(model_id IS NULL, NULL, {safe_divide("tp", "n_positive")}) AS "precision",
       if(model_id IS NULL, NULL, {safe_divide("tp", "n_accepts")}) AS recall, "precision" > 0.1 AS passes_gate
FROM months
"""
