"""DuckDB SQL equivalent of the rule-based part of ``queries.url_verdicts``."""

URL_RULE_MATCHES_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
rests AS (
    SELECT page_id, if(contains(url, '://'), split_part(split_part(url[instr(url, '://') + 3:], '?', 1), '#', 1), '')
        AS rest
    FROM pages),
parts AS (
    SELECT page_id, rest[length(split_part(rest, '/', 1)) + 1:] AS path,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
