"""Predict a host's industry from the words in its URLs and titles.

The model is a count table: the number of labelled hosts that use each word, in total and per industry.
Training and inference use joins, so neither the vocabulary nor the set of industries has to fit on one machine.
Subtracting a host's own contribution from the counts gives the exact leave-one-out model.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from sitelink.functions.names import industry_key
from sitelink.linking.rules import get_pages_with_host
from sitelink.operators.joins import lookup
from sitelink.operators.rows import first_per_key, union_all
from sitelink.operators.scratch import materialize
from sitelink.schemas import WEBSITE_WIDTHS

# A word only votes for industries with at least this share of its hosts, which limits it to a few industries.
MIN_SHARE = 0.3

# Additive smoothing to down-weight rare words: a pseudocount added to each word's total host count.
SMOOTHING_HOSTS = 2

# Votes are quantized to integer multiples of this unit, so their total doesn't depend on summation order.
_VOTE_PRECISION = 1e-6


@dataclass(frozen=True)
class HostExamples:
    """The `label` and distinct words of each `host`."""

    labels: DataFrame
    words: DataFrame

    @classmethod
    def gather(cls, websites: DataFrame) -> "HostExamples":
        """Build examples, labelling each host with its most frequently declared industry. Most have no label."""
        pages = get_pages_with_host(websites)
        declared_industry = industry_key("industry")
        valid_industry = when(
            length(declared_industry) <= WEBSITE_WIDTHS["industry"], declared_industry
        )
        counts = pages.groupBy("host", valid_industry.alias("label")).count()
        labels = first_per_key(
            counts, ["host"], [isnull("label"), desc("count"), "label"]
        )
        labels = materialize(labels.drop("count"))

        text = lower(concat_ws(" ", "url", "company_name"))
        words = pages.select(
            "host",
            explode(regexp_extract_all(text, lit(r"\p{L}{2,}"), 0)).alias("word"),
        )
        return cls(labels, materialize(lookup(words.distinct(), labels, "host")))


def train_industry_model(examples: HostExamples) -> DataFrame:
    """Return rows of `word`, `industry`, `n_hosts` and `n_word_hosts`. Null-word rows hold per-industry totals."""
    labelled = examples.words.filter("label is not null")
    counts = labelled.groupBy("word", col("label").alias("industry")).agg(
        count("*").alias("n_hosts")
    )
    counts = lookup(
        counts, labelled.groupBy("word").agg(count("*").alias("n_word_hosts")), "word"
    )
    class_counts = (
        examples.labels.dropna()
        .groupBy(col("label").alias("industry"))
        .agg(count("*").alias("n_hosts"))
    )
    # Keep only counts that could reach MIN_SHARE when one host is left out.
    return union_all(
        [
            counts.filter(col("n_hosts") >= (col("n_word_hosts") - 1) * MIN_SHARE),
            class_counts,
        ]
    )


def predict_industries(examples: HostExamples, model: DataFrame) -> DataFrame:
    """Return each host's `label` and its leave-one-out `predicted` industry.

    Each word's vote is weighted by how strongly it predicts the industry. Hosts without votes fall back to the
    majority class.
    """
    n_hosts = col("n_hosts") - col("label").eqNullSafe(col("industry")).cast("int")
    n_word_hosts = col("n_word_hosts") - col("label").isNotNull().cast("int")
    vote_weight = F.round(
        -log1p(-n_hosts / (n_word_hosts + SMOOTHING_HOSTS)) / _VOTE_PRECISION
    ).cast("bigint")
    votes = (
        lookup(examples.words, model, "word", "inner")
        .filter((n_hosts > 0) & (n_hosts >= n_word_hosts * MIN_SHARE))
        .groupBy("host", "industry")
        .agg(F.sum(vote_weight).alias("votes"))
    )
    top_industries = first_per_key(votes, ["host"], [desc("votes"), "industry"])
    predicted = coalesce("industry", _leave_one_out_majority_class(model))
    return examples.labels.join(top_industries, "host", "left").select(
        "host", "label", predicted.alias("predicted")
    )


def compute_prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled hosts and the prediction accuracy on them."""
    labelled = predictions.filter("label is not null")
    return labelled.selectExpr(
        "count(*) as n_labelled", "avg(int(predicted <=> label)) as accuracy"
    )


def _leave_one_out_majority_class(model: DataFrame) -> Column:
    """Return the most frequent industry, not counting the host's own `label`. Only the top two can qualify."""
    top_two = model.filter("word is null").orderBy(desc("n_hosts"), "industry").limit(2)
    top_classes = top_two.agg(
        sort_array(collect_list(struct("n_hosts", "industry")))
    ).scalar()

    def sort_key(candidate: Column) -> Column:
        n_others = candidate["n_hosts"] - col("label").eqNullSafe(
            candidate["industry"]
        ).cast("int")
        return when(
            n_others > 0,
            struct((-n_others).alias("rank"), candidate["industry"].alias("industry")),
        )

    return least(sort_key(get(top_classes, 0)), sort_key(get(top_classes, 1)))[
        "industry"
    ]
