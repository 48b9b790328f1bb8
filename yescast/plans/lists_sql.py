"""DuckDB SQL equivalents of the queries in ``plans.lists``."""

from yescast.plans.shared_sql import UPLOADS_CTES, REPLACE_NAN_CLAUSE

PARSE_UPLOADS_SQL = f"WITH {UPLOADS_CTES} SELECT * EXCLUDE (is_first) FROM cells"

VALIDATE_UPLOADS_SQL = f"""
WITH {UPLOADS_CTES}
SELECT upload_id, verdict,
       if(verdict = 'ok', count(record_no), NULL) AS n_records,
       if(verdict = 'ok', count(record_no) - count(field_value), NULL) AS n_without_id,
       if(verdict = 'ok', count(DISTINCT field_value), NULL) AS n_channels
FROM verdicts LEFT JOIN (SELECT * FROM cells WHERE column_name = 'channel_id' AND is_first) USING (upload_id)
GROUP BY upload_id, verdict
"""

STACK_SCORING_LISTS_SQL = f"""
WITH {UPLOADS_CTES}
SELECT 'upload' AS origin, upload_id AS origin_id,
       max(field_value) FILTER (column_name = 'channel_id') AS channel_id,
       max(field_value) FILTER (column_name = 'country') AS country,
       max(field_value) FILTER (column_name = 'note') AS note
FROM cells WHERE is_first GROUP BY upload_id, record_no
UNION ALL
SELECT 'list', list_id, channel_id, country, note FROM list_entries
"""

LOOKUP_LISTED_FEATURES_SQL = f"""
SELECT * {REPLACE_NAN_CLAUSE} FROM creator_features WHERE channel_id IN (SELECT channel_id FROM list_entries)
"""

JOIN_LIST_FEATURES_SQL = f"""
SELECT * {REPLACE_NAN_CLAUSE}
FROM (SELECT * RENAME (country AS country_x) FROM list_entries)
JOIN (SELECT * RENAME (country AS country_y) FROM creator_features) USING (channel_id)
"""

LIST_MATCH_REPORT_SQL = """
SELECT list_id, count(*) AS n_entries, count(*) FILTER (matches = 0) AS n_unmatched,
       count(*) FILTER (matches = 1) AS n_single, count(*) FILTER (matches > 1) AS n_multiplied,
       count(DISTINCT channel_id) AS n_channels, sum(matches)::BIGINT AS n_result_rows
FROM (SELECT *, (SELECT count(*) FROM creator_features f WHERE f.channel_id = e.channel_id) AS matches
      FROM (SELECT DISTINCT * FROM list_entries) e)
GROUP BY list_id
"""
