"""DuckDB SQL equivalents of the `crawl` queries, except those that open archives, which SQL cannot do."""

from sitelink.queries.common_sql import (
    ACCEPTED_PAGES,
    ARCHIVE_BASE_URL,
    EXTRACTED_PAGES,
    INDEX_ENTRIES,
    RESPONSES,
    host,
)

_DOWNLOADABLE = f"(SELECT * FROM {INDEX_ENTRIES} WHERE in_domain AND status = 200 AND file_name <> '')"

CRAWL_INDEX_SCAN = f"""
SELECT line_id, crawl, is_valid, url, host, in_domain, file_name, captured_at, status, byte_offset, byte_length
FROM {INDEX_ENTRIES}
"""

FIRST_INDEX_ENTRIES = f"""
SELECT crawl, row_number() OVER (PARTITION BY crawl ORDER BY url, file_name, line_id)::INT AS position, url,
    {ARCHIVE_BASE_URL} || file_name AS archive_url
FROM {INDEX_ENTRIES} WHERE in_domain AND file_name <> '' QUALIFY position <= 50
"""

EXTRACT_PAGE_FIELDS = f"""
SELECT record_id, url, captured_at, company_name, industry, reject_reason FROM {EXTRACTED_PAGES}
"""

EXTRACT_UNTIL_FIRST_ERROR = f"""
SELECT record_id, file_name, record_no, url, company_name, industry FROM {EXTRACTED_PAGES}
QUALIFY count(reject_reason) OVER (PARTITION BY file_name ORDER BY record_no) = 0
"""

PAGE_TITLE_HISTORY = f"""
WITH captures AS (
    SELECT *, row_number() OVER in_order = 1 OR company_name IS DISTINCT FROM lag(company_name) OVER in_order AS opens
    FROM {ACCEPTED_PAGES} WHERE captured_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY url ORDER BY captured_at, record_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY captured_at, record_id)::INT AS version_no FROM captures)
SELECT url, version_no, company_name, min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to, count(*) AS n_captures
FROM numbered GROUP BY url, version_no, company_name
"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE pages AS (
    SELECT DISTINCT ON (url) url, http_status, http_location FROM {RESPONSES} WHERE url <> ''
    ORDER BY captured_at DESC NULLS LAST, record_id DESC),
redirects AS (
    SELECT url, if(http_location LIKE '/%', regexp_extract(url, '^([^/?#]*://)?[^/?#]*'), '') || http_location AS target
    FROM pages WHERE http_status IN (301, 302, 303, 307, 308) AND http_location <> ''),
walks AS (
    SELECT url, target, [url] AS visited FROM redirects
    UNION ALL
    SELECT walks.url, redirects.target, visited || [redirects.url]
    FROM walks JOIN redirects ON redirects.url = walks.target WHERE NOT list_contains(visited, redirects.url)),
ends AS (FROM walks WHERE target NOT IN (SELECT url FROM redirects))
SELECT redirects.url,
    CASE WHEN ends.url IS NULL THEN 'loop' WHEN pages.url IS NULL THEN 'uncrawled' ELSE 'resolved' END AS outcome,
    ends.target AS final_url, len(visited)::INT AS hops, http_status AS final_status
FROM redirects LEFT JOIN ends ON ends.url = redirects.url LEFT JOIN pages ON pages.url = ends.target
"""

ARCHIVE_YIELD_RANKING = f"""
WITH entries AS {_DOWNLOADABLE},
ranked AS (
    SELECT crawl, file_name, count(DISTINCT url) AS n_urls,
        row_number() OVER (PARTITION BY crawl ORDER BY count(DISTINCT url) DESC, file_name) AS position
    FROM entries GROUP BY crawl, file_name),
urls AS (SELECT crawl, url, min(position) AS reached_at FROM entries JOIN ranked USING (crawl, file_name) GROUP BY ALL)
SELECT ranked.*, count(*) FILTER (reached_at <= position) AS urls_so_far,
    count(*) FILTER (reached_at < position) < 200000 AS needed
FROM ranked JOIN urls USING (crawl) GROUP BY ALL
"""

_PICKS = "".join(
    f""",
    pick_{n} AS MATERIALIZED (
        SELECT DISTINCT ON (crawl) crawl, {n} AS pick_no, file_name, count(*) AS n_new_hosts
        FROM uncovered_{n - 1} GROUP BY crawl, file_name ORDER BY n_new_hosts DESC, file_name),
    uncovered_{n} AS MATERIALIZED (
        FROM uncovered_{n - 1}
        ANTI JOIN (FROM uncovered_{n - 1} SEMI JOIN pick_{n} USING (crawl, file_name)) covered USING (crawl, host))"""
    for n in range(1, 11)
)

GREEDY_ARCHIVE_COVER = f"""
WITH uncovered_0 AS MATERIALIZED (SELECT DISTINCT crawl, file_name, host FROM {_DOWNLOADABLE}){_PICKS}
SELECT *, sum(n_new_hosts) OVER (PARTITION BY crawl ORDER BY pick_no)::BIGINT AS n_hosts_so_far
FROM ({" UNION ALL ".join(f"FROM pick_{n}" for n in range(1, 11))})
"""

EXACT_CRAWL_REACH = f"""
SELECT crawl, count(*) AS n_entries, count(DISTINCT url) AS n_urls, count(DISTINCT host) AS n_hosts
FROM {INDEX_ENTRIES} WHERE in_domain GROUP BY ROLLUP (crawl)
"""

CRAWL_CHURN = f"""
WITH pages AS (
    SELECT DISTINCT ON (crawl, url) crawl, host, url, digest, true AS present
    FROM {INDEX_ENTRIES} WHERE in_domain AND status = 200 ORDER BY captured_at DESC NULLS LAST, line_id DESC),
crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS predecessor FROM crawl_index GROUP BY crawl),
later AS (SELECT pages.* FROM pages JOIN crawls USING (crawl) WHERE predecessor IS NOT NULL),
earlier AS (SELECT pages.* REPLACE (crawls.crawl AS crawl) FROM pages JOIN crawls ON predecessor = pages.crawl)
SELECT crawl, host,
    count(*) FILTER (earlier.present IS NULL) AS n_new,
    count(*) FILTER (later.present IS NULL) AS n_gone,
    count(*) FILTER (later.digest = earlier.digest) AS n_same,
    count(*) FILTER (later.present AND earlier.present AND (later.digest = earlier.digest) IS NOT TRUE) AS n_changed
FROM later FULL JOIN earlier USING (crawl, host, url) GROUP BY ALL
"""

WEBSITE_LIVENESS = f"""
WITH newest AS (
    SELECT DISTINCT ON (url) url, count(DISTINCT crawl) OVER (PARTITION BY url) AS n_crawls, captured_at, status
    FROM {INDEX_ENTRIES} WHERE captured_at IS NOT NULL AND status IS NOT NULL
    ORDER BY captured_at DESC, line_id DESC)
SELECT website_id, coalesce(n_crawls, 0) AS n_crawls, captured_at AS last_seen, status AS last_status,
    CASE WHEN status IS NULL THEN 'unseen' WHEN status BETWEEN 200 AND 299 THEN 'live'
         WHEN status BETWEEN 300 AND 399 THEN 'moved' ELSE 'failing' END AS liveness
FROM websites LEFT JOIN newest USING (url)
"""

UNCRAWLED_LINKED_HOSTS = rf"""
WITH targets AS (
    SELECT url,
        unnest(regexp_extract_all(decode(payload, 'ignore'), '(?i)href\s*=\s*["'']?https?://[^"''\s<>]+')) AS link
    FROM {RESPONSES}),
links AS (SELECT url, {host("url")} AS linking_host, {host("link")} AS host FROM targets)
SELECT host, count(DISTINCT linking_host) AS n_linking_hosts, count(DISTINCT url) AS n_linking_pages
FROM links ANTI JOIN {INDEX_ENTRIES} USING (host) WHERE '.' || host LIKE '%.com.au' AND host <> linking_host
GROUP BY host
"""
