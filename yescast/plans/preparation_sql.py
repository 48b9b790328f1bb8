"""DuckDB SQL equivalents of the queries in ``plans.preparation``."""

from yescast.plans.shared_sql import TRAINING_ROWS_CTE, null_if_nan, union_all
from yescast.schema import (
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    FLOAT_FEATURES,
)


def _value_counts_sql(table: str) -> str:
    return union_all(
        f"""SELECT '{name}' AS feature, {name} AS category_value, count(*) AS n
            FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"""
        for name in CATEGORICAL_FEATURES
    )


def _bucket(name: str) -> str:
    vocabulary_sql = f"SELECT category_value FROM top_values WHERE feature = '{name}'"
    return f"CASE WHEN {name} IS NULL THEN NULL WHEN {name} IN ({vocabulary_sql}) THEN {name} ELSE 'Other' END AS {name}_bucket"


_COLUMN_RANGES_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {name in FLOAT_FEATURES} AS is_real,
               min({null_if_nan(name)})::DOUBLE AS low, max({null_if_nan(name)})::DOUBLE AS high
        FROM invitations""" for name in ("is_accept", *NUMERIC_FEATURES, *FLAG_FEATURES)
)

NARROW_NUMERIC_TYPES_SQL = f"""
SELECT column_name, low AS min_value, high AS max_value, types[1] AS narrow_type, types[2] AS stored_type
FROM (
    SELECT *, CASE WHEN low IS NULL THEN ['unchanged', 'unchanged']
                   WHEN is_real AND greatest(-low, high) <= 65504 THEN ['float16', 'float']
                   WHEN is_real AND greatest(-low, high) <= 3.4028234663852886e38 THEN ['float32', 'float']
                   WHEN is_real THEN ['float64', 'double']
                   WHEN low >= -128 AND high <= 127 THEN ['int8', 'tinyint']
                   WHEN low >= 0 AND high <= 255 THEN ['uint8', 'smallint']
                   WHEN low >= -32768 AND high <= 32767 THEN ['int16', 'smallint']
                   WHEN low >= 0 AND high <= 65535 THEN ['uint16', 'int']
                   WHEN low >= -2147483648 AND high <= 2147483647 THEN ['int32', 'int']
                   WHEN low >= 0 AND high <= 4294967295 THEN ['uint32', 'bigint']
                   ELSE ['int64', 'bigint'] END AS types
    FROM ({_COLUMN_RANGES_SQL}))
"""

REMOVE_OUTLIER_ROWS_SQL = f"""
SELECT * FROM (SELECT application_id, is_accept, {null_if_nan("ccv_30_d")} AS ccv_30_d, account_age_days FROM invitations)
WHERE NOT coalesce(ccv_30_d > 700, false) AND NOT coalesce(account_age_days < 0, false)
"""

CATEGORY_SHARES_SQL = f"SELECT *, n / sum(n) OVER (PARTITION BY feature) AS share FROM ({_value_counts_sql('invitations')})"

_INPUT_ROWS_SQL = union_all(
    [
        *(
            f"SELECT '{name}' AS input_name, '{name}' AS feature, NULL AS value, 0 AS number"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"SELECT DISTINCT '{name}_' || {name}, '{name}', {name}::VARCHAR, {name} FROM bucketed"
            for name in FLAG_FEATURES
        ),
        *(
            f"SELECT DISTINCT '{name}_bucket_' || {name}_bucket, '{name}', {name}_bucket, 0 FROM bucketed"
            for name in CATEGORICAL_FEATURES
        ),
    ]
)

_PREPARATION_CTES = f"""
WITH {TRAINING_ROWS_CTE},
top_values AS (
    SELECT feature, row_number() OVER by_rank::INT AS rank_no, category_value, n,
           sum(n) OVER by_rank / sum(n) OVER (PARTITION BY feature) AS covered_share
    FROM ({_value_counts_sql("training_rows")})
    WINDOW by_rank AS (PARTITION BY feature ORDER BY n DESC, category_value)
    QUALIFY rank_no <= if(feature = 'most_played_game', 25, 10)),
bucketed AS (SELECT *, {", ".join(map(_bucket, CATEGORICAL_FEATURES))} FROM training_rows),
model_inputs AS (
    SELECT row_number() OVER (
               ORDER BY list_position({list(NUMERIC_FEATURES + FLAG_FEATURES + CATEGORICAL_FEATURES)}, feature), number, value
           )::INT - 1 AS input_no,
           input_name, feature, value AS category_value
    FROM ({_INPUT_ROWS_SQL}) WHERE input_name IS NOT NULL)
"""

TOP_CATEGORY_VALUES_SQL = f"{_PREPARATION_CTES} SELECT * FROM top_values"

PREPARE_TRAINING_SET_SQL = f"""{_PREPARATION_CTES}
SELECT is_accept, {", ".join(f"{null_if_nan(name)} AS {name}" for name in NUMERIC_FEATURES)},
       {", ".join(f"{name}::VARCHAR AS {name}" for name in FLAG_FEATURES)},
       {", ".join(f"{name}_bucket" for name in CATEGORICAL_FEATURES)}
FROM bucketed
"""

TRAINING_COLUMN_LIST_SQL = f"{_PREPARATION_CTES} SELECT * FROM model_inputs"

ONE_HOT_TRAINING_MATRIX_SQL = f"""{_PREPARATION_CTES}
SELECT application_id, is_accept::DOUBLE AS label,
       list_transform(names, lambda name: CASE name
           {" ".join(f"WHEN '{name}' THEN {null_if_nan(name)}::DOUBLE" for name in NUMERIC_FEATURES)}
           {" ".join(f"WHEN '{name}_' || {name} THEN 1" for name in FLAG_FEATURES)}
           {" ".join(f"WHEN '{name}_bucket_' || {name}_bucket THEN 1" for name in CATEGORICAL_FEATURES)}
           ELSE 0 END) AS inputs
FROM bucketed, (SELECT list(input_name ORDER BY input_no) AS names FROM model_inputs)
"""
