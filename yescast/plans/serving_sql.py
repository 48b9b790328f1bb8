"""DuckDB SQL equivalents of the queries in ``plans.serving``."""

from yescast.plans.shared_sql import (
    BUCKET_COLUMNS_SQL,
    INPUT_VECTOR_SQL,
    SERVED_MODEL_CTE,
    TRAINING_ROWS_CTE,
    null_if_nan,
    union_all,
)
from yescast.schema import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES

_SERVING_CTES = f"{SERVED_MODEL_CTE}, serve AS (SELECT creator_features.*, feature_names, {BUCKET_COLUMNS_SQL} FROM creator_features, served)"

MODEL_VOCABULARY_SQL = """
WITH names AS (
    SELECT model_id, unnest(range(len(feature_names)))::INT AS input_no, unnest(feature_names) AS name
    FROM stored_models)
""" + union_all(
    f"""SELECT model_id, input_no, '{name}' AS feature,
               regexp_replace(name, '^{name}_bucket_', '') AS category_value,
               (SELECT count(*) FROM creator_features WHERE '{name}_bucket_' || {name} = name) AS n_feature_rows
        FROM names WHERE prefix(name, '{name}_bucket_')"""
    for name in CATEGORICAL_FEATURES
)

SERVING_BUCKETS_SQL = f"""
WITH {_SERVING_CTES} SELECT channel_id, {", ".join(f"{name}_bucket" for name in CATEGORICAL_FEATURES)} FROM serve
"""

SERVING_FEATURE_MATRIX_SQL = (
    f"WITH {_SERVING_CTES} SELECT channel_id, {INPUT_VECTOR_SQL} AS inputs FROM serve"
)

_AVAILABLE_INPUTS_SQL = union_all(
    [
        *(
            f"SELECT '{name}' AS input_name, count({null_if_nan(name)}) AS n FROM serve"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"SELECT '{name}_' || {name}, count(*) FROM serve WHERE {name} IS NOT NULL GROUP BY ALL"
            for name in (
                *FLAG_FEATURES,
                *(f"{category}_bucket" for category in CATEGORICAL_FEATURES),
            )
        ),
    ]
)

SERVING_ALIGNMENT_REPORT_SQL = f"""
WITH {_SERVING_CTES},
wanted AS (SELECT unnest(feature_names) AS input_name, unnest(range(len(feature_names)))::INT AS input_no FROM served)
SELECT input_name, input_no,
       CASE WHEN n IS NULL THEN 'zero_filled' WHEN input_no IS NULL THEN 'dropped' ELSE 'matched' END AS alignment,
       coalesce(n, 0) AS n_rows
FROM ({_AVAILABLE_INPUTS_SQL}) FULL JOIN wanted USING (input_name)
"""

_UNPIVOTED_BUCKETS_SQL = union_all(
    f"SELECT '{dataset}' AS side, '{name}' AS feature, {name}_bucket AS bucket FROM {dataset}"
    for dataset in ("train", "serve")
    for name in CATEGORICAL_FEATURES
)

BUCKET_SHARE_TRAIN_VS_SERVE_SQL = f"""
WITH {_SERVING_CTES}, {TRAINING_ROWS_CTE}, train AS (SELECT {BUCKET_COLUMNS_SQL} FROM training_rows, served)
SELECT *, n_train / nullif(sum(n_train) OVER (PARTITION BY feature), 0) AS train_share,
       n_serve / nullif(sum(n_serve) OVER (PARTITION BY feature), 0) AS serve_share
FROM (SELECT feature, bucket, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'serve') AS n_serve
      FROM ({_UNPIVOTED_BUCKETS_SQL}) WHERE bucket IS NOT NULL GROUP BY ALL)
"""
