"""DuckDB reference SQL for the queries in `checks`."""

from sitelink.queries.common_sql import EXTRACTED_PAGES, FIRST_REGISTER_ROWS, RESPONSES
from sitelink.schemas import REGISTER_WIDTHS, WEBSITE_WIDTHS

UNIQUE_ABN = (
    "FROM (SELECT abn, count(*) AS n_rows FROM abr_data GROUP BY ALL) WHERE n_rows > 1"
)

CHECK_VERDICT = f"""
SELECT count(*) AS failures, count(*) > 0 AS should_warn, count(*) > 0 AS should_error FROM ({UNIQUE_ABN})
"""

CHECK_NOT_NULL = """
SELECT 'websites' AS table_name, 'url' AS column_name, website_id::VARCHAR AS row_key FROM websites WHERE url IS NULL
UNION ALL SELECT 'abr_data', 'company_name', abn FROM abr_data WHERE company_name IS NULL
"""

CHECK_UNIQUE = """
SELECT 'websites' AS table_name, url, NULL::BIGINT AS website_id, NULL::VARCHAR AS abn, count(*) AS n_rows
    FROM websites WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'link_reviews', NULL, website_id, abn, count(*)
    FROM link_reviews WHERE website_id IS NOT NULL AND abn IS NOT NULL GROUP BY website_id, abn HAVING count(*) > 1
"""

CHECK_PRIMARY_KEY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value,
        if({key} IS NULL, 'missing', 'repeated') AS problem, count(*) AS n_rows
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in (
        ("websites", "website_id"),
        ("abr_data", "abn"),
        ("register_rows", "raw_abn"),
    )
)

CHECK_FOREIGN_KEY = " UNION ALL ".join(
    f"""
    SELECT review_id, '{column}' AS column_name, {column}::VARCHAR AS missing_value
    FROM link_reviews ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"""
    for column, parent in (("website_id", "websites"), ("abn", "abr_data"))
)

CHECK_MAX_LENGTH = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {key}::VARCHAR AS row_key,
        length(rtrim({column}, ' '))::INT AS n_chars, {width} AS max_chars
    FROM {table} WHERE n_chars > {width}"""
    for table, key, widths in (
        ("websites", "website_id", WEBSITE_WIDTHS),
        ("abr_data", "abn", REGISTER_WIDTHS),
    )
    for column, width in widths.items()
)

STAGE_ROW_COUNTS = f"""
WITH pages AS {EXTRACTED_PAGES}, kept AS {FIRST_REGISTER_ROWS}
SELECT 'records_delivered' AS stage, count(*) AS n_rows FROM warc_records
UNION ALL SELECT 'records', count(DISTINCT record_id) FROM warc_records
UNION ALL SELECT 'responses', count(*) FROM {RESPONSES}
UNION ALL SELECT 'in_scope', count(*) FROM pages
UNION ALL SELECT 'accepted', count(*) FROM pages WHERE reject_reason IS NULL
UNION ALL SELECT 'named', count(*) FROM pages WHERE company_name <> ''
UNION ALL SELECT 'named_urls', count(DISTINCT url) FROM pages WHERE company_name <> ''
UNION ALL SELECT 'register_read', count(*) FROM register_rows
UNION ALL SELECT 'register_kept', count(*) FROM kept
UNION ALL SELECT 'register_filled', count(*) FROM kept WHERE raw_name IS NULL OR raw_status IS NULL OR raw_type IS NULL
"""

EXACT_LENGTH_QUANTILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, permille, n_values, n_chars
    FROM (
        SELECT length({column})::INT AS n_chars, count(*) OVER () AS n_values,
            row_number() OVER (ORDER BY length({column})) AS position, unnest([500, 900, 990, 999]) AS permille
        FROM {table} WHERE {column} IS NOT NULL)
    WHERE position = (n_values * permille + 999) // 1000"""
    for table, column in (
        *(("websites", column) for column in WEBSITE_WIDTHS),
        ("abr_data", "company_name"),
    )
)

EXACT_KEY_FREQUENCIES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS key_value, count(*) AS n_rows, sum(count(*)) OVER () AS n_values
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column in (("websites", "company_name"), ("register_rows", "raw_abn"))
)
