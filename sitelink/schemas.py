"""Explicit schemas for the stored tables, so reads don't have to infer them from file footers."""

CRAWL_INDEX = "line_id bigint, crawl string, json_line string"

CRAWL_ARCHIVES = "file_name string, crawl string, is_local boolean, published_at timestamp_ntz, file_bytes binary"

WARC_RECORDS = (
    "record_id bigint, crawl string, file_name string, record_no bigint, rec_type string, "
    "headers map<string,string>, http_status int, http_content_type string, http_location string, "
    "payload binary, received_at timestamp_ntz"
)

REGISTER_ROWS = (
    "src_row bigint, raw_abn string, raw_name string, raw_status string, raw_type string, raw_acn string, "
    "raw_registered string, raw_state string, raw_state_number string, raw_current string, "
    "raw_name_start string"
)

REGISTER_FILES = "file_name string, file_text string"

BULK_EXTRACT = "file_name string, file_bytes binary"

WEBSITES = (
    "website_id bigint, url string, company_name string, industry string, crawl_date date, "
    "extracted_at timestamp_ntz"
)

ABR_DATA = (
    "abn string, company_name string, business_status string, entity_type string, postcode string, "
    "updated_at timestamp_ntz"
)

LINK_REVIEWS = "review_id bigint, website_id bigint, abn string, is_match boolean, reviewed_at timestamp_ntz"

TABLES = {
    "crawl_index": CRAWL_INDEX,
    "crawl_archives": CRAWL_ARCHIVES,
    "warc_records": WARC_RECORDS,
    "register_rows": REGISTER_ROWS,
    "register_files": REGISTER_FILES,
    "bulk_extract": BULK_EXTRACT,
    "websites": WEBSITES,
    "abr_data": ABR_DATA,
    "link_reviews": LINK_REVIEWS,
}

# Widths, in characters, of the text columns in the serving database.
WEBSITE_WIDTHS = {"url": 255, "company_name": 255, "industry": 100}
REGISTER_WIDTHS = {
    "abn": 11,
    "company_name": 255,
    "business_status": 50,
    "entity_type": 50,
    "postcode": 4,
}
MAPPING_WIDTHS = {"abn": 11}
