"""DuckDB SQL equivalents of the queries in `reports`."""

from sitelink.queries import links_sql
from sitelink.queries.builds_sql import WEBSITE_ABR_MAPPING
from sitelink.queries.common_sql import (
    CURRENT_PAGES,
    EXTRACTED_PAGES,
    LABELLED_PAIRS,
    LINKS,
    PAGES_WITH_LINK_COUNT,
    host,
    industry_key,
)

COMPANY_WEB_PROFILE = f"""
WITH links AS {LINKS},
industries AS (
    SELECT DISTINCT ON (abn) abn, {industry_key("industry")} AS declared FROM links WHERE declared IS NOT NULL
    GROUP BY abn, declared ORDER BY count(*) DESC, declared)
SELECT abn, count(DISTINCT url) AS n_pages, count(DISTINCT host) AS n_hosts,
    first(url ORDER BY length(url) NULLS LAST, url) AS main_url, declared AS industry,
    max(extracted_at) AS last_extracted
FROM (SELECT DISTINCT abn FROM abr_data WHERE abn IS NOT NULL)
LEFT JOIN links USING (abn) LEFT JOIN industries USING (abn) GROUP BY abn, declared
"""

MATCH_COVERAGE = f"""
WITH pages AS (
    SELECT strftime(extracted_at, '%Y-%m') AS load_month, {industry_key("industry")} AS industry, n_links
    FROM {PAGES_WITH_LINK_COUNT})
SELECT grain, load_month, industry, count(*) AS n_pages, count(*) FILTER (n_links = 0) AS n_unmatched,
    count(*) FILTER (n_links = 1) AS n_single, count(*) FILTER (n_links > 1) AS n_ambiguous,
    count(*) FILTER (n_links > 0) / count(*) AS match_rate
FROM (
    SELECT 'both' AS grain, * FROM pages
    UNION ALL SELECT 'month', load_month, NULL, n_links FROM pages
    UNION ALL SELECT 'industry', NULL, industry, n_links FROM pages
    UNION ALL SELECT 'total', NULL, NULL, n_links FROM pages)
GROUP BY grain, load_month, industry
"""

INACTIVE_COMPANIES_ONLINE = f"""
WITH inactive AS (
    SELECT company_name, count(DISTINCT abn) AS n_abns FROM abr_data WHERE company_name <> ''
    GROUP BY company_name HAVING count(*) = count(*) FILTER (business_status = 'DRGD'))
SELECT {host("url")} AS host, company_name, count(*) AS n_pages, n_abns, max(captured_at) AS last_seen
FROM {CURRENT_PAGES} JOIN inactive USING (company_name) WHERE http_status = 200 AND host IS NOT NULL GROUP BY ALL
"""

NAME_FANOUT = """
SELECT company_name, count(DISTINCT website_id) AS n_pages, count(*) // n_pages AS n_register_rows,
    count(DISTINCT abn) AS n_abns, count(*) AS n_pairs
FROM websites JOIN abr_data USING (company_name) GROUP BY company_name HAVING n_register_rows > 1
"""

TOP_UNMATCHED_TITLES = f"""
SELECT row_number() OVER (ORDER BY n_hosts DESC, n_pages DESC, company_name)::INT AS position, *
FROM (
    SELECT company_name, count(DISTINCT {host("url")}) AS n_hosts, count(*) AS n_pages
    FROM websites ANTI JOIN abr_data USING (company_name) WHERE company_name IS NOT NULL GROUP BY company_name)
QUALIFY position <= 100
"""

_METHODS = {
    "website_abr_mapping": WEBSITE_ABR_MAPPING,
    "normalized_name_mapping": links_sql.NORMALIZED_NAME_MAPPING,
    "title_contains_name_mapping": links_sql.TITLE_CONTAINS_NAME_MAPPING,
    "fuzzy_name_mapping": links_sql.FUZZY_NAME_MAPPING,
    "tiered_mapping": links_sql.TIERED_MAPPING,
}

MAPPING_ACCURACY = " UNION ALL ".join(f"""
    SELECT '{method}' AS method,
        count(hit) FILTER (label) AS true_pos, count(hit) FILTER (NOT label) AS false_pos,
        count(*) FILTER (label AND hit IS NULL) AS false_neg, count(*) FILTER (NOT label AND hit IS NULL) AS true_neg,
        true_pos / nullif(count(hit), 0) AS precision_rate, true_pos / nullif(count(*) FILTER (label), 0) AS recall_rate
    FROM {LABELLED_PAIRS}
    LEFT JOIN (SELECT DISTINCT website_id, abn, true AS hit FROM ({mapping_sql})) USING (website_id, abn)
    WHERE label IS NOT NULL""" for method, mapping_sql in _METHODS.items())

PAGE_STRATA = f"""
SELECT website_id, CASE n_links WHEN 0 THEN 'unmatched' WHEN 1 THEN 'single' ELSE 'ambiguous' END AS stratum,
    url, company_name
FROM {PAGES_WITH_LINK_COUNT}
"""

EXACT_MATCH_RATE = f"""
SELECT crawl, count(*) AS n_pages,
    count(*) FILTER (company_name <> '' AND company_name IN (SELECT company_name FROM abr_data))
        / count(*) AS match_rate
FROM {EXTRACTED_PAGES} GROUP BY crawl
"""
