"""Shared SQL fragments for the DuckDB reference queries.

The SQL is written to be easy to verify on small data, not for performance. It expects each dataset table to be
registered as a view with the same name.
"""

from html.entities import name2codepoint

RUN_TIME = "TIMESTAMP '2024-01-01 00:00:00'"
ARCHIVE_BASE_URL = "'https://data.example.org/'"


def host(url: str) -> str:
    """Return SQL that extracts the lowercase host from a URL."""
    return f"nullif(lower(regexp_extract({url}, '://([^/?#:]*)', 1)), '')"


def words(name: str) -> str:
    """Return SQL that splits a name into uppercase tokens and drops legal forms such as PTY and LTD."""
    tokens = rf"regexp_extract_all(upper({name}), '[\p{{L}}\p{{N}}]+')"
    return f"list_filter({tokens}, lambda word: word NOT IN ('PTY', 'PROPRIETARY', 'LTD', 'LIMITED'))"


def name_key(name: str) -> str:
    """Return SQL that normalizes a name by joining its tokens with spaces."""
    return f"nullif(array_to_string({words(name)}, ' '), '')"


def industry_key(industry: str) -> str:
    """Return SQL that lowercases an industry and trims surrounding spaces."""
    return f"nullif(trim(lower({industry}), ' '), '')"


def exceeds_width(**widths: int) -> str:
    """Return a SQL predicate that is true when any column exceeds its width, ignoring trailing spaces."""
    conditions = (
        f"length(rtrim({column}, ' ')) > {width}" for column, width in widths.items()
    )
    return f"coalesce({' OR '.join(conditions)}, false)"


def parse_timestamp(text: str, mask: str, timestamp_format: str) -> str:
    """Return SQL that parses `text` as a timestamp if it fully matches `mask`, where 9 stands for any digit."""
    pattern = mask.replace("9", "[0-9]")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{timestamp_format}') END"


def _unescape_html(text: str) -> str:
    """Return SQL that decodes numeric character references and HTML 4 named entities."""
    entities = ", ".join(
        f"'{name}': {code}" for name, code in {**name2codepoint, "apos": 39}.items()
    )
    cp1252_codepoints = [
        ord(bytes([code]).decode("cp1252", "ignore") or chr(code))
        for code in range(128, 160)
    ]
    name = "regexp_extract(piece, '^(#[xX][0-9a-fA-F]+|#[0-9]+|[A-Za-z0-9]+);?', 1)"
    codepoint = f"CASE WHEN piece LIKE '#%' THEN try_cast(regexp_replace({name}[2:], '[xX]', '0x') AS INT) END"
    character = f"""list_transform([coalesce({codepoint}, MAP {{{entities}}}[{name}])],
        lambda code: chr(CASE WHEN code BETWEEN 128 AND 159 THEN {cp1252_codepoints}[code - 127] ELSE code END))[1]"""
    decoded = f"coalesce({character} || regexp_replace(piece[length({name}) + 1:], '^;', ''), '&' || piece)"
    segments = f"list_transform(string_split({text}, '&'), lambda piece, i: if(i = 1, piece, {decoded}))"
    return f"array_to_string({segments}, '')"


def _parse_integer_field(field: str, sql_type: str) -> str:
    return f"try_cast(nullif(regexp_extract(entry->>'{field}', '^-?[0-9]+$'), '') AS {sql_type})"


WEBSITE_TOO_LONG = exceeds_width(url=255, company_name=255, industry=100)
NAME_START = f"{parse_timestamp('raw_name_start', '99/99/9999', '%d/%m/%Y')}::DATE"

INDEX_ENTRIES = f"""(
    SELECT *, coalesce(host = 'com.au' OR host LIKE '%.com.au', false) AS in_domain
    FROM (
        SELECT line_id, crawl, entry IS NOT NULL AS is_valid, entry->>'url' AS url,
            {host("entry->>'url'")} AS host, entry->>'filename' AS file_name, entry->>'digest' AS digest,
            {parse_timestamp("entry->>'timestamp'", "9" * 14, "%Y%m%d%H%M%S")} AS captured_at,
            {_parse_integer_field("status", "INT")} AS status,
            {_parse_integer_field("offset", "BIGINT")} AS byte_offset,
            {_parse_integer_field("length", "BIGINT")} AS byte_length
        FROM (
            SELECT *, CASE WHEN json_valid(json_line) AND ltrim(json_line) LIKE '{{%' THEN json_line END AS entry
            FROM crawl_index)))"""

RESPONSES = f"""(
    SELECT *, headers['warc-target-uri'] AS url,
        {parse_timestamp("headers['warc-date']", "9999-99-99T99:99:99Z", "%Y-%m-%dT%H:%M:%SZ")} AS captured_at
    FROM (SELECT DISTINCT ON (record_id) * FROM warc_records WHERE rec_type = 'response'))"""

WANTED_RESPONSES = f"(SELECT *, decode(payload, 'ignore') AS body FROM {RESPONSES} WHERE contains(url, '.com.au'))"

# These regexes assume well-formed HTML; the tests check edge cases against a real HTML parser.
EXTRACTED_PAGES = rf"""(
    WITH visible AS (
        SELECT *, regexp_replace(body, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS page
        FROM {WANTED_RESPONSES}),
    tags AS (
        SELECT *, regexp_extract_all(page, '(?is)<title(?:\s[^>]*)?>(.*?)(?:</title|$)', 1)[1] AS title,
            regexp_extract_all(page, '(?i:<meta\s[^>]*?name)=["'']?industry(?:["''\s][^>]*)?>')[1] AS meta
        FROM visible),
    judged AS (
        SELECT *, regexp_extract_all(meta, '(?i)content=("[^"]*"|''[^'']*'')', 1)[1][2:-2] AS content,
            CASE WHEN title = '' THEN 'empty_title'
                 WHEN regexp_matches(title, '</?[A-Za-z][^>]*>') THEN 'tags_in_title'
                 WHEN NOT regexp_matches(meta, '(?i)content=') THEN 'no_content' END AS reject_reason
        FROM tags)
    SELECT record_id, crawl, file_name, record_no, http_status, url, captured_at, reject_reason,
        CASE WHEN reject_reason IS NULL
             THEN regexp_replace({_unescape_html("title")}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END AS company_name,
        CASE WHEN reject_reason IS NULL THEN {_unescape_html("content")} END AS industry
    FROM judged)"""

ACCEPTED_PAGES = f"(SELECT * FROM {EXTRACTED_PAGES} WHERE reject_reason IS NULL)"

CURRENT_PAGES = f"""(
    SELECT DISTINCT ON (url) * FROM {ACCEPTED_PAGES} ORDER BY captured_at DESC NULLS LAST, record_id DESC)"""

FIRST_REGISTER_ROWS = (
    "(SELECT DISTINCT ON (raw_abn) * FROM register_rows ORDER BY src_row)"
)

CLEANED_RELEASE = f"""(
    SELECT raw_abn AS abn, coalesce(raw_name, '') AS company_name,
        coalesce(raw_status, 'Unknown') AS business_status, coalesce(raw_type, 'Unknown') AS entity_type,
        NULL::VARCHAR AS postcode, {RUN_TIME} AS updated_at, src_row
    FROM {FIRST_REGISTER_ROWS})"""

CURRENT_REGISTER = """(
    SELECT DISTINCT ON (abn) * FROM abr_data WHERE abn IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, company_name, business_status, entity_type, postcode)"""

SCORED_MAPPING = """(
    SELECT row_number() OVER (ORDER BY website_id, abn NULLS LAST) AS mapping_id, website_id, abn,
        if(found, 1.0, 0.8)::DOUBLE AS confidence_score
    FROM websites LEFT JOIN (SELECT company_name, abn, true AS found FROM abr_data) USING (company_name))"""

LINKS = f"""(
    SELECT websites.*, {host("url")} AS host, abn
    FROM websites JOIN (SELECT DISTINCT company_name, abn FROM abr_data WHERE abn IS NOT NULL) USING (company_name)
    WHERE company_name <> '')"""

PAGES_WITH_LINK_COUNT = f"""(
    SELECT *, (SELECT count(*) FROM {LINKS} links WHERE links.website_id = pages.website_id) AS n_links
    FROM websites pages)"""

LABELLED_PAIRS = """(
    SELECT DISTINCT ON (website_id, abn) website_id, abn, is_match AS label FROM link_reviews
    WHERE website_id IN (SELECT website_id FROM websites) AND abn IN (SELECT abn FROM abr_data)
    ORDER BY is_match IS NULL, reviewed_at DESC NULLS LAST, review_id DESC)"""
