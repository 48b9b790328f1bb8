"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from __future__ import annotations

from yescast.schema import (
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    FLOAT_FEATURES,
)


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def null_if_nan(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def tier_sql(rate: str) -> str:
    return f"""CASE WHEN {rate} BETWEEN 0 AND 0.25 THEN 'Tier_4' WHEN {rate} BETWEEN 0.25 AND 0.5 THEN 'Tier_3'
                    WHEN {rate} BETWEEN 0.5 AND 0.75 THEN 'Tier_2' WHEN {rate} BETWEEN 0.75 AND 1 THEN 'Tier_1' END"""


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def bucket(feature: str) -> str:
    """Build the bucket expression for a categorical feature; the model's ``feature_names`` must be in scope."""
    in_vocabulary = f"list_contains(feature_names, '{feature}_bucket_' || {feature})"
    return f"CASE WHEN {feature} IS NULL THEN NULL WHEN {in_vocabulary} THEN {feature} ELSE 'Other' END"


REPLACE_NAN_CLAUSE = "REPLACE ({})".format(
    ", ".join(f"{null_if_nan(name)} AS {name}" for name in FLOAT_FEATURES)
)

TRAINING_ROWS_CTE = """training_rows AS (
    SELECT * FROM invitations
    WHERE is_accept IN (0, 1) AND (ccv_30_d IS NULL OR isnan(ccv_30_d) OR ccv_30_d <= 700))"""

LABELLED_CTE = "labelled AS (SELECT * FROM holdout_predictions WHERE is_accept IN (0, 1) AND isfinite(prediction))"

SERVED_MODEL_CTE = """served AS (
    SELECT * FROM stored_models WHERE kind = 'CLASSIFIER' ORDER BY saved_at DESC, model_id DESC LIMIT 1)"""

BUCKET_COLUMNS_SQL = ", ".join(
    f"{bucket(name)} AS {name}_bucket" for name in CATEGORICAL_FEATURES
)

# Feature vector expression; requires the columns produced by BUCKET_COLUMNS_SQL.
INPUT_VECTOR_SQL = (
    "list_transform(feature_names, lambda name: CASE name {} {} {} ELSE 0 END)".format(
        " ".join(
            f"WHEN '{name}' THEN {null_if_nan(name)}::DOUBLE"
            for name in NUMERIC_FEATURES
        ),
        " ".join(
            f"WHEN '{name}_' || {name} THEN ({name} IN (0, 1))::DOUBLE"
            for name in FLAG_FEATURES
        ),
        " ".join(
            f"WHEN '{name}_bucket_' || {name}_bucket THEN 1"
            for name in CATEGORICAL_FEATURES
        ),
    )
)


def scores(features_table: str, models_table: str) -> str:
    """Clauses for WITH RECURSIVE that walk every tree; ``scores`` has each row with row_no, model_id and rate."""
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {features_table}),
    input_values AS MATERIALIZED (
        SELECT row_no, model_id, unnest(range(len(feature_names))) AS input_no, unnest({INPUT_VECTOR_SQL}) AS value
        FROM (SELECT numbered.*, model_id, feature_names, {BUCKET_COLUMNS_SQL} FROM numbered, {models_table})),
    walk(row_no, model_id, tree_no, node_no) AS (
        SELECT row_no, model_id, tree_no, node_no
        FROM numbered, (SELECT * FROM tree_nodes SEMI JOIN {models_table} USING (model_id) WHERE node_no = 0)
        UNION ALL
        SELECT row_no, model_id, tree_no, if(coalesce(value < threshold, missing_left), left_no, right_no)
        FROM walk
        JOIN tree_nodes USING (model_id, tree_no, node_no)
        LEFT JOIN input_values USING (row_no, model_id, input_no)
        WHERE input_no >= 0),
    leaf_sums AS (
        SELECT row_no, model_id, fsum(leaf_value ORDER BY tree_no) AS leaves
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) WHERE input_no = -1 GROUP BY ALL),
    scores AS (
        SELECT pairs.*, 1 / (1 + exp(-(base_margin + coalesce(leaves, 0)))) AS rate
        FROM (SELECT numbered.*, model_id, base_margin FROM numbered, {models_table}) pairs
        LEFT JOIN leaf_sums USING (row_no, model_id))"""


CREATOR_SCORES_CTES = f"""{SERVED_MODEL_CTE}, {scores("creator_features", "served")},
    channel_rates AS (SELECT channel_id, max(rate) AS rate FROM scores GROUP BY ALL)"""

_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)"""

# ``verdicts`` has one row per upload; ``cells`` has one row per data record and header column of each valid upload.
UPLOADS_CTES = rf"""
    texts AS (
        SELECT upload_id, file_bytes,
               replace(regexp_replace(regexp_replace(try(decode(file_bytes)), '^\x{{FEFF}}', ''),
                                      '\r\n?', chr(10), 'g'), '=', ',') || chr(10) AS text
        FROM list_uploads),
    tokens AS (
        SELECT upload_id, unnest(found) AS token, unnest(range(len(found))) AS token_no
        FROM (SELECT upload_id, regexp_extract_all(text, '{_FIELD_PATTERN}[,\n]') AS found FROM texts)),
    lines AS (
        SELECT *, regexp_replace(token, '[,\n]$', '') AS raw,
               count(*) FILTER (suffix(token, chr(10))) OVER (
                   PARTITION BY upload_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens),
    fields AS (
        SELECT upload_id, dense_rank() OVER (PARTITION BY upload_id ORDER BY line) - 1 AS record_no,
               row_number() OVER (PARTITION BY upload_id, line ORDER BY token_no)::INT AS column_no,
               if(prefix(raw, '"'),
                  replace(regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', 1), '""', '"')
                      || regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', 2),
                  raw) AS value
        FROM (SELECT * FROM lines
              QUALIFY count(*) OVER (PARTITION BY upload_id, line) > 1 OR regexp_matches(raw, '[^ \t]'))),
    shapes AS (
        SELECT upload_id, bool_or(record_no = 0 AND value = 'channel_id') AS has_key,
               max(column_no) > max(column_no) FILTER (record_no = 0) AS is_too_wide
        FROM fields GROUP BY ALL),
    verdicts AS (
        SELECT upload_id,
               CASE WHEN file_bytes IS NULL THEN 'no_file' WHEN text IS NULL THEN 'not_utf8'
                    WHEN NOT regexp_full_match(text, '(?:{_FIELD_PATTERN}[,\n])*') THEN 'open_quote'
                    WHEN has_key IS NULL THEN 'empty' WHEN NOT has_key THEN 'no_channel_id'
                    WHEN is_too_wide THEN 'too_many_fields' ELSE 'ok' END AS verdict
        FROM texts LEFT JOIN shapes USING (upload_id)),
    header AS (
        SELECT upload_id, column_no, value AS column_name,
               column_no = min(column_no) OVER (PARTITION BY upload_id, value) AS is_first
        FROM fields JOIN verdicts USING (upload_id) WHERE record_no = 0 AND verdict = 'ok'),
    cells AS (
        SELECT upload_id, record_no, column_no, column_name, is_first, nullif(value, '') AS field_value
        FROM (SELECT DISTINCT upload_id, record_no FROM fields WHERE record_no > 0)
        JOIN header USING (upload_id) LEFT JOIN fields USING (upload_id, record_no, column_no))"""
