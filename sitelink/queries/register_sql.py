"""DuckDB SQL equivalents of the `register` queries, except those that read source files."""

from sitelink.queries.common_sql import CLEANED_RELEASE, NAME_START

REGISTER_PREVIEW = "SELECT src_row, raw_abn, raw_name, raw_status, raw_type FROM register_rows ORDER BY src_row LIMIT 5"

DEDUP_REGISTER_ROWS = f"SELECT * FROM {CLEANED_RELEASE}"

ABN_VALIDITY_AUDIT = """
SELECT src_row, raw_abn, CASE
    WHEN coalesce(digits, '') = '' THEN 'missing'
    WHEN digits = '0' THEN 'placeholder'
    WHEN NOT regexp_full_match(digits, '[0-9]{11}') THEN 'malformed'
    WHEN list_sum(list_transform([10, 1, 3, 5, 7, 9, 11, 13, 15, 17, 19],
        lambda weight, i: weight * (try_cast(digits[i] AS INT) - (i = 1)::INT))) % 89 <> 0 THEN 'checksum'
    WHEN contains(raw_abn, ' ') THEN 'spacing' END AS problem
FROM (SELECT *, replace(raw_abn, ' ', '') AS digits FROM register_rows) WHERE problem IS NOT NULL
"""

_RAW_FIELDS = (
    "abn",
    "name",
    "status",
    "type",
    "acn",
    "registered",
    "state",
    "state_number",
    "current",
    "name_start",
)

REGISTER_COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH cells AS (SELECT raw_{field} AS cell FROM register_rows),
    top AS (SELECT cell, count(*) AS n FROM cells WHERE cell IS NOT NULL GROUP BY cell ORDER BY n DESC, cell LIMIT 1)
    SELECT 'raw_{field}' AS column_name, count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
        min(length(cell))::INT AS min_chars, max(length(cell))::INT AS max_chars,
        (SELECT cell FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM cells)""" for field in _RAW_FIELDS)

REGISTER_DUPLICATE_CONFLICTS = """
SELECT raw_abn AS abn, count(*) AS n_rows, count(DISTINCT raw_name) AS n_names,
    count(DISTINCT raw_status) AS n_statuses, count(DISTINCT raw_type) AS n_types, count(DISTINCT raw_acn) AS n_acns,
    first(raw_current ORDER BY src_row) IS NOT DISTINCT FROM 'Y' AS keeps_current
FROM register_rows GROUP BY raw_abn HAVING greatest(n_names, n_statuses, n_types, n_acns) > 1
"""

REGISTER_NAME_HISTORY = f"""
WITH daily AS (
    SELECT DISTINCT ON (acn, valid_from) raw_acn AS acn, {NAME_START} AS valid_from, raw_name, raw_abn
    FROM register_rows WHERE raw_acn IS NOT NULL AND raw_name IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY raw_current IS DISTINCT FROM 'Y', src_row),
starts AS (FROM daily QUALIFY raw_name IS DISTINCT FROM lag(raw_name) OVER (PARTITION BY acn ORDER BY valid_from))
SELECT acn, valid_from, lead(valid_from) OVER (PARTITION BY acn ORDER BY valid_from) AS valid_to,
    raw_name AS company_name, raw_abn AS abn
FROM starts
"""

REGISTER_ENTITY_CLUSTERS = """
WITH RECURSIVE numbers AS (
    SELECT src_row, min(src_row) OVER (PARTITION BY kind, replace(number, ' ', '')) AS first_row
    FROM register_rows UNPIVOT (number FOR kind IN (raw_abn, raw_acn))
    WHERE replace(number, ' ', '') NOT IN ('', '0')),
edges(a, b) AS (SELECT src_row, first_row FROM numbers UNION SELECT first_row, src_row FROM numbers),
reach(origin, src_row) AS (
    SELECT src_row, src_row FROM register_rows
    UNION SELECT origin, b FROM reach JOIN edges ON a = src_row WHERE b > origin)
SELECT src_row, min(origin) AS entity_row, count(*) OVER (PARTITION BY min(origin)) AS n_rows
FROM reach GROUP BY src_row
"""
