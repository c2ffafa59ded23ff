"""Training jobs. Each saves its `model`, held-out `quality` metrics and results under the output path."""

from pyspark.sql import DataFrame

from sitelink import storage
from sitelink.learning import industry, links
from sitelink.learning.page_names import find_page_names
from sitelink.learning.patterns import evaluate_scores
from sitelink.linking.evaluation import get_labelled_pairs
from sitelink.operators.scratch import scratch_scope
from sitelink.session import run_concurrently
from sitelink.sources.folders import overwrite_parquet


@scratch_scope()
def score_reviewed_links(
    reviews: DataFrame, websites: DataFrame, register: DataFrame, output: str
) -> DataFrame:
    """Train a link model on the reviews, then write and return the held-out `scores` of all proposed links."""
    evidence = links.LinkEvidence.gather(websites, register)
    model, scored = links.train_link_model(
        evidence, get_labelled_pairs(reviews, websites, register)
    )
    scores, _ = run_concurrently(
        lambda: _write_table(scored, output, "scores"),
        lambda: model.save(storage.join(output, "model")),
    )
    _write_table(evaluate_scores(scores), output, "quality")
    return scores


@scratch_scope()
def choose_links(
    reviews: DataFrame, websites: DataFrame, register: DataFrame, output: str
) -> DataFrame:
    """Train a ranker on the reviews, then write and return each page's most probable company as `links`."""
    evidence = links.LinkEvidence.gather(websites, register)
    examples, candidates = run_concurrently(
        lambda: evidence.patterns(get_labelled_pairs(reviews, websites, register)),
        lambda: evidence.patterns(links.generate_candidate_links(evidence)),
    )
    model = links.train_candidate_ranker(examples, candidates)
    scored = model.score(examples)
    best_links, *_ = run_concurrently(
        lambda: _write_table(
            links.select_best_links(websites, model.score(candidates)), output, "links"
        ),
        lambda: _write_table(evaluate_scores(scored), output, "quality"),
        lambda: model.save(storage.join(output, "model")),
    )
    return best_links


@scratch_scope()
def classify_hosts(websites: DataFrame, output: str) -> DataFrame:
    """Train a classifier on hosts that declare an industry, then write and return `predictions` for all hosts."""
    examples = industry.HostExamples.gather(websites)
    model = _write_table(industry.train_industry_model(examples), output, "model")
    predictions = _write_table(
        industry.predict_industries(examples, model), output, "predictions"
    )
    _write_table(industry.compute_prediction_accuracy(predictions), output, "quality")
    return predictions


@scratch_scope()
def name_untitled_pages(
    records: DataFrame, register: DataFrame, output: str
) -> DataFrame:
    """Train a company name extractor, then write and return `names` for pages whose title lacks the owner's name."""
    result = find_page_names(records, register)
    names, *_ = run_concurrently(
        lambda: _write_table(result.names, output, "names"),
        lambda: _write_table(evaluate_scores(result.held_out), output, "quality"),
        lambda: result.model.save(storage.join(output, "model")),
    )
    return names


def _write_table(df: DataFrame, output: str, name: str) -> DataFrame:
    return overwrite_parquet(df, storage.join(output, name)).rows
