"""DuckDB queries that reproduce the results of ``plans.warehouse``."""

from yescast.plans.shared_sql import null_if_nan, union_all
from yescast.schema import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES

# Table name -> (numeric columns, non-numeric columns).
_COLUMNS_BY_TABLE = {
    "invitations": (
        ("is_accept", *NUMERIC_FEATURES, *FLAG_FEATURES),
        ("application_id", *CATEGORICAL_FEATURES),
    ),
    "creator_features": (
        (*NUMERIC_FEATURES, *FLAG_FEATURES),
        ("channel_id", *CATEGORICAL_FEATURES, "refreshed_at"),
    ),
    "sponsorships": (
        ("campaign_id", "offer_usd"),
        (
            "application_id",
            "channel_id",
            "status",
            "status_at",
            "is_automated",
            "message",
            "loaded_at",
        ),
    ),
}


def column_counts(table: str, group: str = "") -> str:
    """Build SQL for each column's n, n_distinct, n_unique and n_empty, optionally grouped by ``group`` (as ``grp``)."""
    numeric_columns, other_columns = _COLUMNS_BY_TABLE[table]
    column_exprs = {
        name: (null_if_nan(name), f"{null_if_nan(name)} = 0")
        for name in numeric_columns
    }
    column_exprs |= {name: (name, f"{name}::VARCHAR = ''") for name in other_columns}
    return union_all(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {group or "NULL"} AS grp, count(*) AS n,
                   count(DISTINCT {value}) AS n_distinct, n_distinct + (count({value}) < n)::INT AS n_unique,
                   count(*) FILTER (coalesce({is_empty}, true)) AS n_empty
            FROM {table} GROUP BY {group or "()"}"""
        for name, (value, is_empty) in column_exprs.items()
    )


def _rounded_fraction_sql(numerator: str) -> str:
    return f"round_even(1000 * {numerator} / nullif(n, 0), 0) / 1000"


READ_TABLE_FILTERED_SQL = """
SELECT 'filtered' AS read_name, application_id, status, offer_usd
FROM sponsorships WHERE status = 'accepted' AND offer_usd >= 100
UNION ALL
(SELECT 'limited', application_id, status, offer_usd
 FROM sponsorships ORDER BY offer_usd DESC NULLS LAST, application_id NULLS LAST, status NULLS LAST LIMIT 100)
"""

FILTER_BY_VALUE_LIST_SQL = """
WITH named AS (SELECT * FROM sponsorships WHERE campaign_id IS NOT NULL),
empty_list AS (SELECT campaign_id FROM named WHERE false),
short_list AS (SELECT campaign_id FROM named GROUP BY ALL ORDER BY count(*) DESC, campaign_id LIMIT 5),
long_list AS (SELECT DISTINCT campaign_id FROM named WHERE offer_usd >= 500)
""" + union_all(
    f"""SELECT '{name}' AS list_name, (SELECT count(*) FROM {name}_list) AS n_values, count(*) AS n_rows,
               count(DISTINCT application_id) AS n_applications
        FROM sponsorships WHERE campaign_id IN (FROM {name}_list)"""
    for name in ("empty", "short", "long")
)

TABLE_ROW_COUNTS_SQL = union_all(f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
               format('interim.{{:<30}}: {{:>12}} rows', '{name}', format('{{:,}}', count(*))) AS line
        FROM {name}""" for name in (*_COLUMNS_BY_TABLE, "list_entries"))

BUILD_CHANNEL_HISTORY_TABLE_SQL = """
SELECT channel_id, count(DISTINCT application_id) AS n_applications,
       count(DISTINCT application_id) FILTER (lower(trim(status, ' ')) = 'accepted') AS n_accepted,
       count(DISTINCT campaign_id) AS n_campaigns, max(offer_usd) AS best_offer_usd, max(status_at) AS last_status_at
FROM sponsorships WHERE channel_id IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, n, n_unique, {_rounded_fraction_sql("n_distinct")} AS cardinality_fraction,
       {_rounded_fraction_sql("n_empty")} AS empty_fraction, n_empty > 0.95 * n AS is_mostly_empty
FROM ({union_all(map(column_counts, _COLUMNS_BY_TABLE))})
"""

COLUMN_PROFILE_BY_CAMPAIGN_SQL = f"""
SELECT grp AS campaign_id, column_name, n, n_unique, n_empty / n AS empty_fraction,
       n_empty > 0.95 * n AS is_mostly_empty
FROM ({column_counts("sponsorships", "campaign_id")}) WHERE column_name != 'campaign_id'
"""

_REPORT_COLUMNS = ("application_id", "campaign_id", "status", "offer_usd", "message")
_STAT_EXPRESSIONS = {
    "...": "'...'",
    "n": "format('{:>8}', format('{:,}', n))",
    "n_unique": "format('{:>8}', format('{:,}', n_unique))",
    "cardinality_fraction": f"printf('%.3f', {_rounded_fraction_sql('n_distinct')})",
    "empty_fraction": f"printf('%.3f', {_rounded_fraction_sql('n_empty')}) || if(n_empty > 0.95 * n, ' ***', '')",
}

TABLE_SUMMARY_REPORT_SQL = f"""
WITH counts AS ({column_counts("sponsorships")}),
tail AS (
    SELECT *, row_number() OVER (
        ORDER BY loaded_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in _REPORT_COLUMNS)}) AS from_end
    FROM sponsorships QUALIFY from_end <= 5)
SELECT row_number() OVER (ORDER BY from_end DESC)::INT AS line_no, 'row' AS label,
       {", ".join(f"{name}::VARCHAR AS {name}" for name in _REPORT_COLUMNS)}
FROM tail
UNION ALL
""" + union_all(
    f"""SELECT ((SELECT count(*) FROM tail) + {offset})::INT, '{label}',
               {", ".join(f"max({stat_expr}) FILTER (column_name = '{name}')" for name in _REPORT_COLUMNS)}
        FROM counts"""
    for offset, (label, stat_expr) in enumerate(_STAT_EXPRESSIONS.items(), 1)
)
