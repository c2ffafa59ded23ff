"""Plain-Python reference implementations of the file-reading queries, using standard library parsers."""

import csv
import gzip
import hashlib
import http.client
import io
import json
import re
import zipfile
import zlib
from collections import Counter, defaultdict, namedtuple
from datetime import datetime
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.etree import ElementTree

from sitelink.queries.common_sql import LINKS
from sitelink.queries.dataset import ARCHIVE_BASE_URL, RUN_TIME
from sitelink.queries.links_sql import HOST_VOTES
from tests.helpers import read_table, run_sql, tuples

Record = namedtuple("Record", "file_name record_no rec_type url date status body")
Entity = namedtuple(
    "Entity", "file_name abn status name state postcode updated trading_names"
)


class PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = None
        self.meta = None
        self.in_title = False
        self.tags_in_title = False

    def handle_starttag(self, tag, attrs):
        self.tags_in_title |= self.in_title
        if tag == "title" and self.title is None:
            self.title, self.in_title = "", True
        if (
            tag == "meta"
            and self.meta is None
            and dict(attrs).get("name") == "industry"
        ):
            self.meta = dict(attrs)

    def handle_endtag(self, tag):
        self.in_title &= tag != "title"
        self.tags_in_title |= self.in_title

    def handle_data(self, data):
        if self.in_title:
            self.title += data


def page_fields(body):
    """Parse an HTML body into (company name, industry, rejection reason)."""
    parser = PageParser()
    parser.feed(body.decode(errors="ignore"))
    parser.close()
    if parser.tags_in_title:
        return None, None, "tags_in_title"
    if parser.title == "":
        return None, None, "empty_title"
    if parser.meta and "content" not in parser.meta:
        return None, None, "no_content"
    return (
        parser.title and parser.title.strip(),
        parser.meta and (parser.meta["content"] or ""),
        None,
    )


def name_key(name):
    words = re.findall(r"[^\W_]+", (name or "").upper())
    return (
        " ".join(
            word
            for word in words
            if word not in ("PTY", "PROPRIETARY", "LTD", "LIMITED")
        )
        or None
    )


def nulls_last(*values):
    return [(value is None, value) for value in values]


def parse_timestamp(text, fmt):
    try:
        return datetime.strptime(text or "", fmt)
    except ValueError:
        return None


def read_archive(file_name, content):
    """Return a gzipped WARC archive's complete records and whether unreadable trailing bytes remain."""
    records = []
    while content:
        decompressor = zlib.decompressobj(31)
        try:
            stream = io.BytesIO(decompressor.decompress(content))
        except zlib.error:
            break
        if not decompressor.eof:
            break
        content = decompressor.unused_data
        lines = list(iter(stream.readline, b"\r\n"))[1:]
        headers = {
            name.lower(): value.strip()
            for name, value in (line.decode().split(":", 1) for line in lines)
        }
        rec_type = headers["warc-type"]
        status = None
        body = stream.read(int(headers["content-length"]))
        if rec_type in ("response", "revisit"):
            status, body = read_response(body)
        elif rec_type == "request":
            body = body.partition(b"\r\n\r\n")[2]
        url = headers.get("warc-target-uri")
        date = parse_timestamp(headers.get("warc-date"), "%Y-%m-%dT%H:%M:%SZ")
        records.append(
            Record(file_name, len(records) + 1, rec_type, url, date, status, body)
        )
    return records, bool(content)


def read_response(message):
    response = http.client.HTTPResponse(
        SimpleNamespace(makefile=lambda _: io.BytesIO(message))
    )
    response.begin()
    body = response.read()
    return response.status, (
        gzip.decompress(body)
        if response.getheader("content-encoding") == "gzip"
        else body
    )


def archives(data_dir):
    return {
        row["file_name"]: read_archive(row["file_name"], row["file_bytes"])
        for row in read_table(data_dir, "crawl_archives")
    }


def extract_in_scope_pages(records):
    return [
        (r, *page_fields(r.body))
        for r in records
        if r.rec_type == "response" and ".com.au" in (r.url or "")
    ]


def read_index_entries(data_dir, domain_only=True):
    for row in read_table(data_dir, "crawl_index"):
        try:
            entry = json.loads(row["json_line"])
        except ValueError:
            continue
        if isinstance(entry, dict) and entry.get("filename") and entry.get("url"):
            host = re.split("[/?#:]", entry["url"].partition("://")[2])[0].lower()
            if f".{host}".endswith(".com.au") or not domain_only:
                yield {**entry, "crawl": row["crawl"]}


def read_register_records(data_dir):
    for row in read_table(data_dir, "register_files"):
        for record in csv.DictReader(
            io.StringIO(row["file_text"], newline=""), delimiter="\t"
        ):
            yield row["file_name"], {
                header: value or None for header, value in record.items() if header
            }


def read_bulk_entities(data_dir):
    def strip_or_none(value):
        return (value or "").strip() or None

    for row in read_table(data_dir, "bulk_extract"):
        if not zipfile.is_zipfile(io.BytesIO(row["file_bytes"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["file_bytes"]))
        for name in (name for name in archive.namelist() if name.endswith(".xml")):
            try:
                root = ElementTree.fromstring(archive.read(name))
            except ElementTree.ParseError:
                continue
            for entity in root:
                updated = parse_timestamp(entity.get("updated"), "%Y%m%d")
                yield Entity(
                    row["file_name"],
                    strip_or_none(entity.findtext("ABN")),
                    next(
                        (
                            strip_or_none(abn.get("status"))
                            for abn in entity.iter("ABN")
                        ),
                        None,
                    ),
                    *(
                        strip_or_none(entity.findtext(path))
                        for path in ("MainName", "Address/State", "Address/Postcode")
                    ),
                    updated and updated.date(),
                    [
                        strip_or_none(name.text)
                        for name in entity.iter("TradingName")
                        if strip_or_none(name.text)
                    ],
                )


def get_addresses_by_abn(data_dir):
    valid_entities = [
        e
        for e in read_bulk_entities(data_dir)
        if e.abn and re.fullmatch("[0-9]{4}", e.postcode or "")
    ]
    valid_entities.sort(
        key=lambda e: nulls_last(
            e.updated and -e.updated.toordinal(), e.postcode, e.state
        ),
        reverse=True,
    )
    return {entity.abn: (entity.state, entity.postcode) for entity in valid_entities}


def warc_scan(data_dir):
    for name, (records, is_corrupt) in archives(data_dir).items():
        for r in records:
            yield name, r.record_no, r.rec_type, r.url, r.status, len(
                r.body
            ), hashlib.md5(r.body).hexdigest(), False
        if is_corrupt:
            yield name, len(records) + 1, None, None, None, None, None, True


def fetch_archives(data_dir):
    store = {row["file_name"]: row for row in read_table(data_dir, "crawl_archives")}
    entry_counts = Counter(
        entry["filename"]
        for entry in read_index_entries(data_dir)
        if entry["crawl"] == "2023-42"
    )
    file_names = {*entry_counts, *(name for name in store if store[name]["is_local"])}
    basename_counts = Counter(name.split("/")[-1] for name in file_names)
    for name in file_names:
        path = "archives/" + (
            name if basename_counts[name.split("/")[-1]] > 1 else name.split("/")[-1]
        )
        size = len(store[name]["file_bytes"]) if name in store else None
        if name in entry_counts:
            yield name, "index", ARCHIVE_BASE_URL + name, path, entry_counts[
                name
            ], name in store, size
        if name in store and store[name]["is_local"]:
            yield name, "local", None, path, 0, True, size


def extract_websites(data_dir):
    file_names = {entry["filename"] for entry in read_index_entries(data_dir)}
    file_names |= {
        row["file_name"]
        for row in read_table(data_dir, "crawl_archives")
        if row["is_local"]
    }
    records = [
        record
        for name, (records, _) in archives(data_dir).items()
        if name in file_names
        for record in records
    ]
    pages = [
        (record.url, name, industry)
        for record, name, industry, reason in extract_in_scope_pages(records)
        if not reason
    ]
    return [
        (n, *page, None, RUN_TIME)
        for n, page in enumerate(sorted(pages, key=lambda page: nulls_last(*page)), 1)
    ]


def resume_extraction(data_dir):
    for name, (records, is_corrupt) in archives(data_dir).items():
        reasons = [reason for *_, reason in extract_in_scope_pages(records)]
        yield name, len(records), reasons.count(None), len(reasons) - reasons.count(
            None
        ), is_corrupt


def fetch_records_by_offset(data_dir):
    store = {
        row["file_name"]: row["file_bytes"]
        for row in read_table(data_dir, "crawl_archives")
    }
    entries = [
        entry
        for entry in read_index_entries(data_dir)
        if entry.get("status") == "200" and entry["filename"] in store
    ]
    ranges = {
        (entry["filename"], entry.get("offset", ""), entry.get("length", ""))
        for entry in entries
    }
    for name, offset, length in (
        (name, int(pos), int(n))
        for name, pos, n in ranges
        if pos.isdigit() and n.isdigit()
    ):
        content = store[name][offset : offset + length]
        records, is_corrupt = read_archive(name, content)
        if (
            is_corrupt
            or len(content) < length
            or [record.rec_type for record in records] != ["response"]
        ):
            yield name, offset, length, "unreadable", None, None, None
        else:
            title, industry, reason = page_fields(records[0].body)
            yield name, offset, length, "rejected" if reason else "ok", records[
                0
            ].url, title, industry


def index_archive_reconciliation(data_dir):
    indexed = {
        (entry["filename"], entry["url"])
        for entry in read_index_entries(data_dir, domain_only=False)
    }
    records = [
        (r.file_name, r.rec_type, r.url)
        for records, _ in archives(data_dir).values()
        for r in records
    ]
    for row in read_table(data_dir, "warc_records"):
        records.append(
            (
                row["file_name"],
                row["rec_type"],
                dict(row["headers"]).get("warc-target-uri"),
            )
        )
    archived = {
        (name, url) for name, rec_type, url in records if rec_type == "response" and url
    }
    counts = [
        Counter(name for name, _ in pairs)
        for pairs in (indexed & archived, indexed - archived, archived - indexed)
    ]
    return [
        (name, *(count[name] for count in counts))
        for name in {name for name, _ in indexed | archived}
    ]


def newest_captures(data_dir):
    captures_by_url = defaultdict(list)
    for records, _ in archives(data_dir).values():
        for record, name, industry, reason in extract_in_scope_pages(records):
            if not reason:
                sort_key = (
                    record.date or datetime.min,
                    record.file_name,
                    record.record_no,
                )
                captures_by_url[record.url].append(
                    (sort_key, name, industry, record.date and record.date.date())
                )
    return [
        (url, *max(captures)[1:], len(captures))
        for url, captures in captures_by_url.items()
    ]


def register_tsv_scan(data_dir):
    headers = ("ABN", "Company Name", "Status", "Type", "ACN", "Name Start Date")
    return [
        (name, *(record[header] for header in headers))
        for name, record in read_register_records(data_dir)
    ]


def clean_register(data_dir):
    records = sorted(
        register_tsv_scan(data_dir),
        key=lambda record: nulls_last(*record[2:5]),
        reverse=True,
    )
    return [
        (abn, name or "", status or "Unknown", entity_type or "Unknown", None, RUN_TIME)
        for abn, (name, status, entity_type) in {
            record[1]: record[2:5] for record in records
        }.items()
    ]


def full_refresh(data_dir):
    pages = {}
    for _, *page, _, _ in extract_websites(data_dir):
        if all(
            len((value or "").rstrip(" ")) <= max_length
            for value, max_length in zip(page, (255, 255, 100))
        ):
            pages.setdefault(page[0], page[1])
    register, rows = clean_register(data_dir), []
    for website_id, (url, title) in enumerate(pages.items(), 1):
        abns = sorted(
            (abn for abn, name, *_ in register if name == title), key=nulls_last
        )
        rows += [(website_id, url, abn, 1.0) for abn in abns] or [
            (website_id, url, None, 0.8)
        ]
    return [(mapping_id, *row) for mapping_id, row in enumerate(rows, 1)]


def bulk_extract_scan(data_dir):
    return [
        (*entity[:-1], "|".join(entity.trading_names) or None)
        for entity in read_bulk_entities(data_dir)
    ]


def postcode_enrichment(data_dir):
    addresses = get_addresses_by_abn(data_dir)
    for row in read_table(data_dir, "abr_data"):
        fallback = row["postcode"], "none" if row["postcode"] is None else "kept"
        yield row["abn"], row["company_name"], *(
            (addresses[row["abn"]][1], "bulk") if row["abn"] in addresses else fallback
        )


def register_source_reconciliation(data_dir):
    list_names = defaultdict(list)
    bulk_names = defaultdict(list)
    for _, record in read_register_records(data_dir):
        list_names[record["ABN"]].append(record["Company Name"])
    for entity in read_bulk_entities(data_dir):
        bulk_names[entity.abn].append(entity.name)
    for abn in {*list_names, *bulk_names} - {None, "0"}:
        outcomes = {
            "only_list": not bulk_names[abn],
            "only_bulk": not list_names[abn],
            "same_name": {*list_names[abn]} & {*bulk_names[abn]} - {None},
            "same_key": {*map(name_key, list_names[abn])}
            & {*map(name_key, bulk_names[abn])} - {None},
        }
        yield abn, len(list_names[abn]), len(bulk_names[abn]), next(
            filter(outcomes.get, outcomes), "different"
        )


def alias_mapping(data_dir):
    aliases = [
        (name, entity.abn, "trading")
        for entity in read_bulk_entities(data_dir)
        for name in entity.trading_names
    ]
    for row in read_table(data_dir, "register_rows"):
        aliases += [(row["raw_name"], row["raw_abn"], "former")] * (
            row["raw_current"] != "Y"
        )
    aliases_by_key = defaultdict(set)
    for name, abn, alias_type in aliases:
        if name_key(name) and abn not in (None, "0"):
            aliases_by_key[name_key(name)].add((abn, alias_type))
    pages = read_table(data_dir, "websites")
    return [
        (page["website_id"], *alias)
        for page in pages
        for alias in aliases_by_key[name_key(page["company_name"])]
    ]


def industry_by_postcode(data_dir):
    addresses = get_addresses_by_abn(data_dir)
    groups = defaultdict(list)
    for link in run_sql(data_dir, LINKS).to_pylist():
        industry = (link["industry"] or "").lower().strip(" ") or None
        groups[*addresses.get(link["abn"], (None, None)), industry].append(
            (link["abn"], link["website_id"])
        )
    return [
        (*group_key, *(len(set(column)) for column in zip(*links)))
        for group_key, links in groups.items()
    ]


def assign_pairs_greedily(pairs):
    assignments = []
    assigned_hosts = set()
    assigned_abns = set()
    for host, abn, votes in sorted(
        pairs, key=lambda pair: (-pair[2], pair[0], pair[1])
    ):
        if host not in assigned_hosts and abn not in assigned_abns:
            assignments.append((host, abn, votes))
            assigned_hosts.add(host)
            assigned_abns.add(abn)
    return assignments


def official_site_assignment(data_dir):
    return assign_pairs_greedily(tuples(run_sql(data_dir, HOST_VOTES)))


def database_refresh(data_dir):
    pages = {}
    for row in sorted(
        read_table(data_dir, "websites"), key=lambda row: row["website_id"]
    ):
        max_lengths = {"url": 255, "company_name": 255, "industry": 100}
        if row["url"] is not None and all(
            len((row[name] or "").rstrip(" ")) <= n for name, n in max_lengths.items()
        ):
            pages.setdefault(
                row["url"][:255],
                (row["website_id"], row["company_name"] and row["company_name"][:255]),
            )
    abns_by_name, rows = defaultdict(list), []
    for abn, name, *_ in sorted(
        clean_register(data_dir), key=lambda company: nulls_last(company[0])
    ):
        abns_by_name[name].append(abn)
    for website_id, title in pages.values():
        rows += [(website_id, abn, 1.0) for abn in abns_by_name[title]] or [
            (website_id, None, 0.8)
        ]
    return [(mapping_id, *row) for mapping_id, row in enumerate(rows, 1)]


def extract_link_urls(body):
    urls, parser = [], HTMLParser()
    parser.handle_starttag = lambda tag, attrs: urls.append(
        tag == "a" and (dict(attrs).get("href") or "").strip()
    )
    parser.feed(body.decode(errors="ignore"))
    return [
        url for url in urls if url and url.lower().startswith(("http://", "https://"))
    ]


def host_of(url):
    return re.split("[/?#:]", url.partition("://")[2])[0].lower() or None
