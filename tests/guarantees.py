"""Invariant checks for queries with no exact expected result: estimates, samples and model scores."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import numpy as np

from sitelink.queries import (
    builds_sql,
    checks_sql,
    common_sql,
    crawl_sql,
    links_sql,
    reports_sql,
)
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    run_sql,
    tuples,
)


def roc_auc(rows):
    """Compute ROC AUC from (label, score) rows as the fraction of correctly ranked positive/negative pairs."""
    negatives = sorted(score for label, score in rows if not label)
    ranks = (
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in rows
        if label
    )
    return mean(ranks) / len(negatives)


def labels(data_dir):
    return {
        (page, abn): label
        for page, abn, label in tuples(run_sql(data_dir, common_sql.LABELLED_PAIRS))
    }


def approx_crawl_reach(result, data_dir):
    exact = {
        crawl: counts
        for crawl, *counts in tuples(run_sql(data_dir, crawl_sql.EXACT_CRAWL_REACH))
    }
    assert_same_rows(
        result.select(["crawl", "n_entries"]),
        [(crawl, counts[0]) for crawl, counts in exact.items()],
    )
    for crawl, *estimates in tuples(result):
        assert all(
            abs(estimate - n) <= max(2, 0.05 * n)
            for estimate, n in zip(estimates, exact[crawl])
        )


def approx_length_quantiles(result, data_dir):
    assert_matches_sql(result, data_dir, checks_sql.EXACT_LENGTH_QUANTILES)


def approx_frequent_keys(result, data_dir):
    estimates = {(column, value): n for column, value, n in tuples(result)}
    for column, value, n, total in tuples(
        run_sql(data_dir, checks_sql.EXACT_KEY_FREQUENCIES)
    ):
        if (column, value) in estimates:
            assert n >= 0.004 * int(total) and abs(
                estimates.pop((column, value)) - n
            ) <= 0.001 * int(total)
        else:
            assert n < 0.005 * int(total)
    assert not estimates


def approx_match_rate(result, data_dir):
    exact = run_sql(data_dir, reports_sql.EXACT_MATCH_RATE)
    assert_same_rows(result.drop("match_rate"), tuples(exact.drop("match_rate")))
    assert all(
        abs(actual[2] - expected[2]) <= 0.03
        for actual, expected in zip(sorted(tuples(result)), sorted(tuples(exact)))
    )


def review_sample(result, data_dir):
    pages = tuples(run_sql(data_dir, reports_sql.PAGE_STRATA))
    sampled = set(tuples(result.drop("weight")))
    assert len(sampled) == result.num_rows and sampled <= set(pages)
    stratum_sizes = Counter(stratum for _, stratum, *_ in pages)
    weights = [
        (stratum, n / min(n, 200))
        for stratum, n in stratum_sizes.items()
        for _ in range(min(n, 200))
    ]
    assert_same_rows(result.select(["stratum", "weight"]), weights)
    for stratum in (stratum for stratum, n in stratum_sizes.items() if n > 200):
        lower_half = sorted(page for page in pages if page[1] == stratum)[
            : stratum_sizes[stratum] // 2
        ]
        assert 70 <= len(sampled.intersection(lower_half)) <= 130


def load_websites_database(result, data_dir):
    assert_matches_sql(
        result.drop(["website_id", "extracted_at"]), data_dir, builds_sql.LOADABLE_PAGES
    )
    assert len(set(result["website_id"].to_pylist()) - {None}) == result.num_rows
    assert (
        result["extracted_at"].null_count == 0
        and result["extracted_at"].type.tz is None
    )


def stream_archive_extraction(result, data_dir):
    assert_same_rows(result.drop("website_id"), brute_force.newest_captures(data_dir))
    assert sorted(result["website_id"].to_pylist()) == list(
        range(1, result.num_rows + 1)
    )


def learned_link_score(result, data_dir):
    assert_matches_sql(
        result.drop("confidence_score"), data_dir, common_sql.LABELLED_PAIRS
    )
    assert all(0 <= score <= 1 for score in result["confidence_score"].to_pylist())


def unlabelled_link_score(result, data_dir):
    assert_same_rows(result.drop("confidence_score"), list(labels(data_dir)))
    assert all(0 <= score <= 1 for score in result["confidence_score"].to_pylist())


def learned_mapping(result, data_dir):
    assert_same_rows(
        result.select(["website_id"]),
        [(page["website_id"],) for page in read_table(data_dir, "websites")],
    )
    abns = {company["abn"] for company in read_table(data_dir, "abr_data")} - {None}
    assert all(
        abn is score is None or (abn in abns and 0.5 <= score <= 1)
        for _, abn, score in tuples(result)
    )


def learned_industry(result, data_dir):
    industry_counts = {}
    for _, host, _, industry in tuples(run_sql(data_dir, links_sql.NORMALIZE_WEBSITES)):
        industry_counts.setdefault(host, Counter()).update(
            [industry] if industry and len(industry) <= 100 else []
        )
    expected = {
        host: max(sorted(counts), key=counts.get, default=None)
        for host, counts in industry_counts.items()
        if host
    }
    assert_same_rows(result.drop("predicted"), expected.items())
    assert set(result["predicted"].to_pylist()) <= set(expected.values()) - {None}


def learned_page_company_name(result, data_dir):
    pages = [
        page
        for page in run_sql(data_dir, common_sql.EXTRACTED_PAGES).to_pylist()
        if page["http_status"] == 200
    ]
    untitled_ids = {
        page["record_id"]
        for page in pages
        if "example" in page["url"] and not page["company_name"]
    }
    result_ids = result["record_id"].to_pylist()
    http_ok_ids = {
        row["record_id"]
        for row in read_table(data_dir, "warc_records")
        if row["http_status"] == 200
    }
    assert (
        len(result_ids) == len(set(result_ids))
        and untitled_ids <= set(result_ids) <= http_ok_ids
    )
    for row in result.to_pylist():
        assert (
            row["confidence_score"] is row["company_name"] is None
            or 0.5 <= row["confidence_score"] <= 1
        )


def non_company_host_detection(result, data_dir):
    hosts = result["host"].to_pylist()
    assert len(hosts) == len(set(hosts))
    assert set(run_sql(data_dir, links_sql.HOST_OWNER)["host"].to_pylist()) <= set(
        hosts
    )
    assert set(result["host_kind"].to_pylist()) <= {
        "company",
        "directory",
        "parked",
        "error_only",
    }
    responses = (
        row
        for row in read_table(data_dir, "warc_records")
        if row["rec_type"] == "response"
    )
    urls = {dict(row["headers"]).get("warc-target-uri") or "" for row in responses}
    assert set(map(brute_force.host_of, urls)) - {None} <= set(hosts)


def export_domain_archives(result, data_dir):
    crawl_by_file = {
        row["file_name"]: row["crawl"] for row in read_table(data_dir, "crawl_archives")
    }
    expected = [
        (crawl_by_file[name], name, record_no, url, status, digest)
        for name, record_no, rec_type, url, status, _, digest, _ in brute_force.warc_scan(
            data_dir
        )
        if rec_type == "response" and ".com.au" in (url or "")
    ]
    assert_same_rows(result.drop(["file_name", "byte_offset", "byte_length"]), expected)
    end_offsets = Counter()
    for row in result.sort_by("byte_offset").to_pylist():
        assert row["byte_offset"] == end_offsets[row["crawl"], row["file_name"]]
        end_offsets[row["crawl"], row["file_name"]] += row["byte_length"]
    assert len(end_offsets) == len({file_name for _, file_name in end_offsets})


def host_link_rank(result, data_dir):
    latest_sql = "SELECT DISTINCT ON (url) url, http_status, payload FROM {} ORDER BY captured_at DESC, record_id DESC"
    pages = [
        (brute_force.host_of(url), body)
        for url, status, body in tuples(
            run_sql(data_dir, latest_sql.format(common_sql.WANTED_RESPONSES))
        )
        if status == 200 and brute_force.host_of(url)
    ]
    links = {
        (host, brute_force.host_of(url))
        for host, body in pages
        for url in brute_force.extract_link_urls(body)
    }
    edges = {(src, dst) for src, dst in links if dst not in (src, None)}
    hosts = sorted({host for host, _ in pages} | {dst for _, dst in edges})
    adjacency = np.array(
        [(src, dst) in edges for dst in hosts for src in hosts], bool
    ).reshape(len(hosts), len(hosts))
    owners = {row[0]: row[1] for row in tuples(run_sql(data_dir, links_sql.HOST_OWNER))}
    assert_same_rows(
        result.drop("score"),
        zip(
            hosts, map(owners.get, hosts), adjacency.sum(axis=1), adjacency.sum(axis=0)
        ),
    )
    transitions = adjacency | ~adjacency.any(axis=0)
    scores = np.linalg.solve(
        np.eye(len(hosts)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(hosts), 0.15),
    )
    assert np.allclose(result.sort_by("host")["score"], scores, rtol=1e-7)
