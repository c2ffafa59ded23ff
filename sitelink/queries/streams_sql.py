"""DuckDB SQL equivalents of the queries in `streams`, computed as one batch over the full input."""

from sitelink.queries.common_sql import (
    ACCEPTED_PAGES,
    ARCHIVE_BASE_URL,
    INDEX_ENTRIES,
    LINKS,
    NAME_START,
    RESPONSES,
    WEBSITE_TOO_LONG,
)

STREAM_ARCHIVE_MANIFEST = f"""
SELECT DISTINCT file_name, {ARCHIVE_BASE_URL} || file_name AS url,
    'archives/' || string_split(file_name, '/')[-1] AS path
FROM {INDEX_ENTRIES} WHERE in_domain AND file_name <> ''
"""

STREAM_REGISTER_UPSERT = f"""
SELECT DISTINCT ON (raw_abn) raw_abn AS abn, coalesce(raw_name, '') AS company_name,
    coalesce(raw_status, 'Unknown') AS business_status, coalesce(raw_type, 'Unknown') AS entity_type,
    {NAME_START} AS name_start, src_row
FROM register_rows WHERE raw_abn <> '0' ORDER BY name_start DESC NULLS LAST, src_row DESC
"""

STREAM_MAPPING = f"""
SELECT DISTINCT record_id, url, abn, if(found, 1.0, 0.8)::DOUBLE AS confidence_score
FROM {ACCEPTED_PAGES}
LEFT JOIN (SELECT company_name, abn, true AS found FROM abr_data WHERE company_name <> '') USING (company_name)
"""

STREAM_TWO_SIDED_MAPPING = f"""
SELECT website_id, abn, if(abn IS NULL, 0.8, 1.0)::DOUBLE AS confidence_score
FROM websites LEFT JOIN {LINKS} USING (website_id)
"""

STREAM_CRAWL_PROGRESS = f"""
SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS n_responses,
    count(*) FILTER (contains(url, '.com.au')) AS n_in_scope, count(*) FILTER (http_status >= 400) AS n_failed,
    count(*) FILTER (received_at > captured_at + INTERVAL 24 HOURS) AS n_late,
    sum(octet_length(payload))::BIGINT AS payload_bytes
FROM {RESPONSES} WHERE captured_at IS NOT NULL GROUP BY hour_start
"""

STREAM_LOAD_CHECKS = f"""
SELECT extracted_at, count(*) AS n_rows, count(*) - count(url) AS n_null_url,
    count(*) FILTER ({WEBSITE_TOO_LONG}) AS n_too_long, count(url) FILTER (website_id > first_id) AS n_repeated,
    n_null_url + n_too_long + n_repeated > 0 AS should_error
FROM (SELECT *, min(website_id) OVER (PARTITION BY url) AS first_id FROM websites) GROUP BY extracted_at
"""
