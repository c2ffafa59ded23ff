"""DuckDB SQL equivalents of the `links` queries."""

from sitelink.queries.common_sql import (
    CURRENT_PAGES,
    CURRENT_REGISTER,
    LINKS,
    WANTED_RESPONSES,
    host,
    industry_key,
    name_key,
    words,
)
from sitelink.queries.crawl_sql import RESOLVE_REDIRECTS
from sitelink.queries.register_sql import REGISTER_NAME_HISTORY

_PAGES = f"(SELECT *, {name_key('company_name')} AS key, {host('url')} AS host FROM websites)"
_NAMES = (
    f"(SELECT *, {name_key('company_name')} AS key FROM abr_data WHERE abn IS NOT NULL)"
)


def _to_single_byte_chars(key: str) -> str:
    """Map non-ASCII characters to lowercase letters (unused in keys), since DuckDB measures edit distance in bytes."""
    char_expr = "if(unicode(letter) < 128, letter, chr(97 + unicode(letter) % 26))"
    return f"array_to_string(list_transform(string_split({key}, ''), lambda letter: {char_expr}), '')"


NORMALIZE_WEBSITES = f"""
SELECT website_id, host, key AS name_key, {industry_key("industry")} AS industry_key FROM {_PAGES}
"""

MAPPING_BY_URL = f"""
SELECT DISTINCT url, try_cast(abn AS BIGINT) AS abn FROM {LINKS} links
WHERE url IS NOT NULL AND regexp_full_match(links.abn, '[0-9]{{1,18}}')
"""

ENRICHED_WEBSITES = f"""
SELECT website_id, url, company_name, industry, abn, business_status, entity_type, postcode
FROM websites LEFT JOIN (FROM {CURRENT_REGISTER} WHERE company_name <> '') USING (company_name)
"""

NORMALIZED_NAME_MAPPING = f"""
SELECT website_id, abn, CASE WHEN abn IS NULL THEN 'none'
    WHEN bool_or(pages.company_name = names.company_name) THEN 'exact' ELSE 'normalized' END AS match_kind
FROM {_PAGES} pages LEFT JOIN {_NAMES} names USING (key) GROUP BY website_id, abn
"""

TITLE_CONTAINS_NAME_MAPPING = f"""
SELECT DISTINCT website_id, abn, len(string_split(names.key, ' '))::INT AS n_words
FROM (SELECT *, unnest(string_split(key, ' ')) AS word FROM {_PAGES}) pages
JOIN {_NAMES} names ON word = split_part(names.key, ' ', 1)
WHERE contains(names.key, ' ') AND contains(' ' || pages.key || ' ', ' ' || names.key || ' ')
QUALIFY n_words = max(n_words) OVER (PARTITION BY website_id)
"""

FUZZY_NAME_MAPPING = f"""
WITH titles AS (SELECT DISTINCT key AS title FROM {_PAGES} WHERE length(key) >= 8),
closest AS (
    SELECT DISTINCT ON (title) title, abn, key, levenshtein(title_bytes, key_bytes)::INT AS distance
    FROM (
        SELECT *, {_to_single_byte_chars("title")} AS title_bytes, length(title) + unnest([-2, -1, 0, 1, 2]) AS n_chars
        FROM titles)
    JOIN (SELECT *, {_to_single_byte_chars("key")} AS key_bytes, length(key) AS n_chars FROM {_NAMES} WHERE length(key) >= 8)
        USING (n_chars)
    WHERE distance <= 2 ORDER BY distance, abn, key)
SELECT website_id, abn, distance, 1 - distance / greatest(length(title), length(closest.key)) AS confidence_score
FROM {_PAGES} pages JOIN closest ON title = pages.key
"""

WEIGHTED_WORD_MAPPING = f"""
WITH entries AS (
    SELECT DISTINCT abn, company_name, unnest({words("company_name")}) AS word FROM abr_data WHERE abn IS NOT NULL),
size AS (SELECT count(DISTINCT (abn, company_name)) AS n FROM entries),
frequencies AS (SELECT word, count(*) AS d FROM entries GROUP BY word),
names AS (
    SELECT *, ln(1 + n / d) AS weight, sqrt(sum(weight ^ 2) OVER (PARTITION BY abn, company_name)) AS norm
    FROM entries JOIN frequencies USING (word), size),
pages AS (
    SELECT *, ln(1 + n / coalesce(d, 1)) AS weight, sqrt(sum(weight ^ 2) OVER (PARTITION BY website_id)) AS norm
    FROM (SELECT DISTINCT website_id, unnest({words("company_name")}) AS word FROM websites)
    LEFT JOIN frequencies USING (word), size)
SELECT website_id, abn, max(cosine) AS similarity
FROM (
    SELECT website_id, abn, sum(pages.weight * names.weight / (pages.norm * names.norm)) AS cosine
    FROM pages JOIN names USING (word) GROUP BY website_id, abn, company_name)
WHERE cosine >= 0.8 GROUP BY ALL
"""

HOST_LABEL_MAPPING = rf"""
SELECT DISTINCT host, abn, n_pages
FROM (SELECT host, count(*) AS n_pages FROM {_PAGES} GROUP BY host)
JOIN {_NAMES} ON replace(lower(key), ' ', '') = replace(split_part(regexp_replace(host, '^www\.', ''), '.', 1), '-', '')
"""

_QUOTED_ABN_EXPR = "replace(unnest(regexp_extract_all(body, '(?i)abn[ :]*([0-9](?: ?[0-9]){10}[0-9]*)', 1)), ' ', '')"
_QUOTED_ABNS = f"(FROM (SELECT DISTINCT record_id, url, {_QUOTED_ABN_EXPR} AS abn FROM {WANTED_RESPONSES}) WHERE length(abn) = 11)"

PAGE_ABN_MAPPING = f"""
SELECT url, abn, count(*) AS n_captures, EXISTS (FROM abr_data WHERE abr_data.abn = quotes.abn) AS in_register
FROM {_QUOTED_ABNS} quotes GROUP BY url, abn
"""

QUOTED_ABN_AGREEMENT = f"""
WITH names AS {_NAMES}
SELECT url, company_name, abn,
    CASE WHEN EXISTS (FROM names WHERE names.key = pages.key AND names.abn = quotes.abn) THEN 'confirms'
         WHEN EXISTS (FROM names WHERE names.key = pages.key) THEN 'contradicts' ELSE 'adds' END AS verdict
FROM (SELECT record_id, company_name, {name_key("company_name")} AS key FROM {CURRENT_PAGES}) pages
JOIN {_QUOTED_ABNS} quotes USING (record_id) WHERE abn IN (SELECT abn FROM abr_data)
"""

NAME_AS_OF_MAPPING = f"""
WITH periods AS ({REGISTER_NAME_HISTORY})
SELECT website_id, acn, abn, latest_name, latest_name <> company_name AS renamed_since
FROM (SELECT *, coalesce(crawl_date, extracted_at::DATE) AS day FROM websites WHERE company_name <> '')
JOIN periods USING (company_name)
JOIN (SELECT acn, arg_max(company_name, valid_from) AS latest_name FROM periods GROUP BY acn) USING (acn)
WHERE valid_from <= day AND (valid_to IS NULL OR valid_to > day)
"""

TIERED_MAPPING = f"""
WITH offers AS (
    SELECT website_id, abn, if(match_kind = 'exact', 1, 2) AS strength
        FROM ({NORMALIZED_NAME_MAPPING}) WHERE abn IS NOT NULL
    UNION ALL SELECT website_id, abn, 3 FROM ({TITLE_CONTAINS_NAME_MAPPING})
    UNION ALL SELECT website_id, abn, 4 FROM {_PAGES} JOIN ({HOST_LABEL_MAPPING}) USING (host)),
chosen AS (
    SELECT DISTINCT ON (website_id) *, count(*) OVER (PARTITION BY website_id, strength) AS n_candidates
    FROM offers
    LEFT JOIN (SELECT DISTINCT abn, true AS is_active FROM abr_data WHERE business_status = 'REGD') USING (abn)
    ORDER BY strength, is_active NULLS LAST, abn)
SELECT website_id, abn, coalesce(['exact', 'normalized', 'contained', 'host'][strength], 'none') AS tier,
    coalesce(n_candidates, 0) AS n_candidates
FROM websites LEFT JOIN chosen USING (website_id)
"""

HOST_VOTES = f"SELECT host, abn, count(DISTINCT url) AS votes FROM {LINKS} WHERE host IS NOT NULL GROUP BY ALL"

HOST_OWNER = f"""
WITH winners AS (
    SELECT DISTINCT ON (host) *, count(*) OVER (PARTITION BY host) AS n FROM ({HOST_VOTES}) ORDER BY votes DESC, abn)
SELECT host, abn, n_pages, coalesce(n, 0) AS n_candidates, coalesce(votes, 0) / n_pages AS share
FROM (SELECT host, count(DISTINCT url) AS n_pages FROM {_PAGES} WHERE host IS NOT NULL GROUP BY host)
LEFT JOIN winners USING (host)
"""

HOST_INHERITED_MAPPING = f"""
WITH winners AS (FROM ({HOST_VOTES}) QUALIFY votes = max(votes) OVER (PARTITION BY host))
SELECT website_id, abn, share FROM {_PAGES} JOIN ({HOST_OWNER}) USING (host)
WHERE share > 0.5 AND website_id NOT IN (SELECT website_id FROM {LINKS})
    AND host IN (SELECT host FROM winners GROUP BY host HAVING count(*) = 1)
"""

COMPANY_SITE_MAPPING = f"""
WITH linked AS (FROM ({TIERED_MAPPING}) JOIN {_PAGES} USING (website_id)),
unfit AS (
    SELECT host FROM linked GROUP BY host
    HAVING count(DISTINCT abn) >= 10 OR 2 * count(*) FILTER (company_name ILIKE '%domain parked%') > count(*)
    UNION SELECT {host("headers['warc-target-uri']")} FROM warc_records WHERE rec_type = 'response' GROUP BY 1
    HAVING count(DISTINCT record_id) >= 2 AND count(*) FILTER (http_status >= 400) = count(*))
SELECT website_id, host, abn, tier, n_candidates FROM linked ANTI JOIN unfit USING (host)
"""

SITE_MIGRATIONS = f"""
WITH moves AS (
    SELECT {host("url")} AS old_host, {host("final_url")} AS new_host, count(*) AS n_moved
    FROM ({RESOLVE_REDIRECTS}) WHERE old_host != new_host GROUP BY 1, 2),
sizes AS (
    SELECT {host("url")} AS old_host, count(DISTINCT url) AS n_urls
    FROM (SELECT headers['warc-target-uri'] AS url FROM warc_records WHERE rec_type = 'response') GROUP BY 1),
carried AS (
    SELECT host AS old_host, abn, count(*) AS n_pages FROM ({TIERED_MAPPING}) JOIN {_PAGES} USING (website_id)
    WHERE abn IS NOT NULL GROUP BY 1, 2)
SELECT old_host, new_host, n_urls, n_moved, abn, coalesce(n_pages, 0) AS n_pages
FROM (SELECT DISTINCT ON (old_host) * FROM moves ORDER BY n_moved DESC, new_host)
JOIN sizes USING (old_host) LEFT JOIN carried USING (old_host)
"""

COMPANY_SITE_CLUSTERS = f"""
WITH RECURSIVE edges AS ({HOST_VOTES}),
reach(origin, abn) AS (
    SELECT abn, abn FROM edges
    UNION SELECT origin, there.abn FROM reach JOIN edges here USING (abn) JOIN edges there USING (host)),
members AS (
    SELECT 'abn' AS node_kind, abn AS node, min(origin) AS cluster_abn FROM reach GROUP BY abn
    UNION ALL SELECT 'host', host, min(origin) FROM reach JOIN edges USING (abn) GROUP BY host)
SELECT *, count(*) FILTER (node_kind = 'host') OVER cluster AS n_hosts,
    count(*) FILTER (node_kind = 'abn') OVER cluster AS n_abns
FROM members WINDOW cluster AS (PARTITION BY cluster_abn)
"""

APPROX_SIMILAR_NAMES = f"""
WITH keys AS (SELECT DISTINCT {name_key("company_name")} AS key FROM abr_data),
trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY key) AS n
    FROM (SELECT DISTINCT key, substr(key, unnest(range(1, length(key) - 1)), 3) AS trigram FROM keys))
SELECT a.key AS key_a, b.key AS key_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.key < b.key
GROUP BY a.key, b.key, a.n, b.n HAVING similarity >= 0.7
"""
