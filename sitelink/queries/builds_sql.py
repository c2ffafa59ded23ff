"""DuckDB reference SQL for the queries in `builds`."""

from sitelink.queries.common_sql import (
    CLEANED_RELEASE,
    CURRENT_PAGES,
    CURRENT_REGISTER,
    LINKS,
    RUN_TIME,
    SCORED_MAPPING,
    WEBSITE_TOO_LONG,
    exceeds_width,
)

WEBSITE_ABR_MAPPING = f"SELECT * FROM {SCORED_MAPPING}"

STG_WEBSITES = "SELECT * FROM websites"

STG_ABR = "SELECT * FROM abr_data"

BUILD_AND_TEST_MODELS = f"""
SELECT *, kind = 'test' AND n_rows > 0 AS should_warn, kind = 'test' AND n_rows > 0 AS should_error
FROM (
    SELECT 'stg_websites' AS node, 'model' AS kind, count(*) AS n_rows FROM websites
    UNION ALL SELECT 'stg_abr', 'model', count(*) FROM abr_data
    UNION ALL SELECT 'website_abr_mapping', 'model', count(*) FROM {SCORED_MAPPING}
    UNION ALL SELECT 'unique_abn', 'test', count(*) FILTER (n > 1)
        FROM (SELECT count(*) AS n FROM abr_data GROUP BY abn))
"""

CHECKED_PUBLISH = f"""
WITH mapping AS {SCORED_MAPPING},
verdicts(table_name, check_name, failures) AS (
    SELECT 'websites', 'primary_key', count(*)
        FROM (SELECT 1 FROM websites GROUP BY website_id HAVING count(*) > 1 OR website_id IS NULL)
    UNION ALL SELECT 'websites', 'not_null', count(*) FROM websites WHERE url IS NULL
    UNION ALL SELECT 'websites', 'unique', count(*) FROM (SELECT 1 FROM websites GROUP BY url HAVING count(url) > 1)
    UNION ALL SELECT 'websites', 'max_length', count(*) FROM websites WHERE {WEBSITE_TOO_LONG}
    UNION ALL SELECT 'abr_data', 'primary_key', count(*)
        FROM (SELECT 1 FROM abr_data GROUP BY abn HAVING count(*) > 1 OR abn IS NULL)
    UNION ALL SELECT 'abr_data', 'not_null', count(*) FROM abr_data WHERE company_name IS NULL
    UNION ALL SELECT 'abr_data', 'max_length', count(*) FROM abr_data
        WHERE {exceeds_width(abn=11, company_name=255, business_status=50, entity_type=50, postcode=4)}
    UNION ALL SELECT 'website_abr_mapping', 'primary_key', 0
    UNION ALL SELECT 'website_abr_mapping', 'unique', count(*)
        FROM (SELECT 1 FROM mapping GROUP BY website_id, abn HAVING count(abn) > 1)
    UNION ALL SELECT 'website_abr_mapping', 'foreign_key', 0
    UNION ALL SELECT 'website_abr_mapping', 'max_length', count(*) FROM mapping WHERE {exceeds_width(abn=11)})
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error,
    if(table_name = 'websites', 'error', 'warn') AS severity,
    table_name = 'abr_data' OR (SELECT max(failures) = 0 FROM verdicts WHERE table_name = 'websites') AS published
FROM verdicts
"""

UPSERT_WEBSITES = f"""
WITH target AS (SELECT DISTINCT ON (url) * FROM websites WHERE url IS NOT NULL ORDER BY website_id),
incoming AS (
    SELECT url, company_name, industry, captured_at::DATE AS crawl_date, {RUN_TIME} AS extracted_at
    FROM {CURRENT_PAGES})
SELECT *, 'kept' AS action FROM target ANTI JOIN incoming USING (url)
UNION ALL
SELECT website_id, incoming.*, if(
        target.company_name IS DISTINCT FROM incoming.company_name
        OR target.industry IS DISTINCT FROM incoming.industry, 'updated', 'confirmed')
    FROM incoming JOIN target USING (url)
UNION ALL
SELECT (SELECT coalesce(max(website_id), 0) FROM websites) + row_number() OVER (ORDER BY url), *, 'inserted'
    FROM incoming ANTI JOIN target USING (url)
"""

MERGE_REGISTER = f"""
WITH target AS {CURRENT_REGISTER},
incoming AS (SELECT * EXCLUDE (src_row) FROM {CLEANED_RELEASE} WHERE abn IS NOT NULL)
SELECT *, 'deleted' AS action FROM target ANTI JOIN incoming USING (abn)
UNION ALL
SELECT *, 'unchanged' FROM target SEMI JOIN incoming USING (abn, company_name, business_status, entity_type)
UNION ALL
SELECT changed.* REPLACE (target.postcode AS postcode), if(target.abn IS NULL, 'inserted', 'updated')
    FROM (FROM incoming ANTI JOIN target USING (abn, company_name, business_status, entity_type)) changed
    LEFT JOIN target ON target.abn = changed.abn
"""

INCREMENTAL_REFRESH = f"""
WITH earlier AS (
    SELECT website_id, abn FROM (SELECT DISTINCT ON (url) * FROM websites WHERE url IS NOT NULL ORDER BY website_id) w
    LEFT JOIN {CURRENT_REGISTER} a ON nullif(w.company_name, '') = a.company_name),
later AS (
    SELECT website_id, url, abn, if(abn IS NULL, 0.8, 1.0)::DOUBLE AS confidence_score FROM ({UPSERT_WEBSITES}) w
    LEFT JOIN (FROM ({MERGE_REGISTER}) WHERE action != 'deleted') a ON nullif(w.company_name, '') = a.company_name)
SELECT later.*, earlier.website_id IS NULL AS is_new
FROM later LEFT JOIN earlier ON earlier.website_id = later.website_id AND earlier.abn IS NOT DISTINCT FROM later.abn
"""

MAPPING_DELTA = f"""
WITH old_links AS (SELECT website_id, abn FROM {LINKS}),
new_links AS (
    SELECT website_id, abn FROM websites JOIN {CLEANED_RELEASE} USING (company_name)
    WHERE company_name <> '' AND abn IS NOT NULL)
SELECT *, CASE WHEN NOT EXISTS (FROM abr_data WHERE abr_data.abn = changes.abn) THEN 'new_abn'
               WHEN NOT EXISTS (FROM register_rows WHERE raw_abn = changes.abn) THEN 'dropped_abn'
               ELSE 'renamed' END AS reason
FROM (
    SELECT *, 'added' AS change FROM (FROM new_links EXCEPT FROM old_links)
    UNION ALL SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM new_links)) changes
"""

LOADABLE_PAGES = f"""
SELECT DISTINCT ON (url[:255]) url[:255] AS url, company_name[:255] AS company_name, industry[:100] AS industry,
    NULL::DATE AS crawl_date
FROM websites WHERE url IS NOT NULL AND NOT {WEBSITE_TOO_LONG} ORDER BY website_id
"""

REPLACE_REGISTER_DATABASE = f"""
SELECT business_status, entity_type, count(*) AS n_rows, sum(length(company_name))::BIGINT AS name_chars,
    min(abn) AS min_abn, max(abn) AS max_abn
FROM {CLEANED_RELEASE} GROUP BY ALL
"""

_EXPORTED_COLUMNS = {
    "websites": (
        "website_id",
        "url",
        "company_name",
        "industry",
        "crawl_date",
        "extracted_at",
    ),
    "abr_data": (
        "abn",
        "company_name",
        "business_status",
        "entity_type",
        "postcode",
        "updated_at",
    ),
}
_NOT_TEXT = ("website_id", "crawl_date", "extracted_at", "updated_at")

EXTERNAL_CSV_SOURCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
        {"NULL" if column in _NOT_TEXT else f"coalesce(sum(length({column})), 0)"}::BIGINT AS n_chars
    FROM {table}"""
    for table, columns in _EXPORTED_COLUMNS.items()
    for column in columns
)
