"""Machine learning queries. Supervised queries also save their model and its holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from sitelink.learning.links import LinkEvidence, score_links_unsupervised
from sitelink.linking.evaluation import get_proposed_pairs
from sitelink.operators.scratch import scratch_folder
from sitelink.plans import training
from sitelink.queries.dataset import table, tables


def learned_link_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of each candidate page-company link with a model trained on manual reviews."""
    inputs = tables(spark, data_dir, "link_reviews", "websites", "abr_data")
    return training.score_reviewed_links(*inputs, scratch_folder(spark, "link-scores"))


def unlabelled_link_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities for candidate links from their agreement patterns, without labels."""
    reviews, websites, register = tables(
        spark, data_dir, "link_reviews", "websites", "abr_data"
    )
    return score_links_unsupervised(
        LinkEvidence.gather(websites, register),
        get_proposed_pairs(reviews, websites, register),
    )


def learned_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each page's most probable company from the full register with a model trained on manual reviews."""
    inputs = tables(spark, data_dir, "link_reviews", "websites", "abr_data")
    return training.choose_links(*inputs, scratch_folder(spark, "learned-links"))


def learned_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an industry for every host from its URLs and titles, since only some pages declare one."""
    return training.classify_hosts(
        table(spark, data_dir, "websites"), scratch_folder(spark, "industries")
    )


def learned_page_company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the owning company's name from a page's headings and footer when its title is missing or generic."""
    inputs = tables(spark, data_dir, "warc_records", "abr_data")
    return training.name_untitled_pages(*inputs, scratch_folder(spark, "page-names"))
