"""Score document quality using hierarchical empirical Bayes.

A classifier maps each text to its evidence: the log likelihood ratio of being high quality. The evidence updates a
prior derived from the document's site. Each path's rate of high-quality documents is beta-distributed around its
host's rate, and each host's rate around the corpus rate, with prior strengths estimated from all documents. Estimates
for large sites are therefore driven by their own data, while sparse sites are shrunk toward the parent level.

If toxicity labels exist, the classifier also learns an abuse lexicon. Toxic text is rejected regardless of its prior.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_substr,
    struct,
    try_parse_url,
    when,
)

from sitelink.llm.abuse import AbuseLexicon, fit_abuse_lexicon
from sitelink.llm.batches import to_list_array, to_struct_array, apply_arrow_udf
from sitelink.llm.sampling import stratified_sample
from sitelink.llm.text_signals import SIGNALS, compute_text_signals
from sitelink.operators.scratch import materialize, scratch_scope

# Evidence assigned to a text with no words, low enough to outweigh any prior.
EMPTY_TEXT_EVIDENCE = -100.0

# Bounds on each level's prior strength, as a pseudo-count of documents.
STRENGTH_RANGE = (2.0, 1e6)

# Site priors are clipped to this range so that strong evidence always overrides them.
PRIOR_RANGE = (0.02, 0.98)

# Reject a text as toxic only above this probability. The threshold is high to avoid dropping clean documents.
MAX_TOXICITY = 0.9

_THRESHOLDS_PER_SIGNAL = 24


class QualityClassifier(NamedTuple):
    """Logistic regression that adds `weights[i, j]` to a text's logit when signal i exceeds `steps[i, j]`."""

    steps: np.ndarray
    weights: np.ndarray
    bias: float
    base_rate: float
    abuse: AbuseLexicon = AbuseLexicon()

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the full text's quality `evidence` (a log likelihood ratio) and its `toxicity`.

        Text that is null or has no words gets EMPTY_TEXT_EVIDENCE and a toxicity of 0.
        """
        return apply_arrow_udf(self._assess, "evidence double, toxicity double", text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        signals = compute_text_signals(texts)
        evidence = ((signals[:, :, None] > self.steps) * self.weights).sum(
            axis=(1, 2)
        ) + self.bias
        evidence = np.where(
            signals[:, SIGNALS.index("words")] > 0, evidence, EMPTY_TEXT_EVIDENCE
        )
        return to_struct_array(evidence=evidence, toxicity=self.abuse.toxicity(texts))


@scratch_scope()
def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, per_class: int = 5000
) -> QualityClassifier:
    """Train on the `text` of at most `per_class` documents for each `quality` class (0 and 1) in `labels`.

    If `labels` has a `toxic` column, an abuse lexicon is trained the same way. Null labels and ids are ignored, and
    duplicate labels count once. Training needs examples of both classes. Otherwise, every text with words
    gets evidence 0 and is treated as high quality (for `quality`), or gets toxicity 0 (for `toxic`).
    """
    labels = labels.select("doc_id", "quality", *({"toxic"} & set(labels.columns)))
    matched_labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )

    def sample(label: str) -> tuple[DataFrame, float]:
        valid_labels = matched_labels.select("doc_id", label).filter(
            col(label).isin(0, 1)
        )
        sampled = stratified_sample(valid_labels, label, per_class, col("doc_id"))
        return (
            docs.select("doc_id", "text").join(broadcast(sampled), "doc_id"),
            valid_labels.agg(avg(label)).first()[0],
        )

    classifier = _fit_signal_classifier(*sample("quality"))
    return (
        classifier._replace(abuse=fit_abuse_lexicon(*sample("toxic")))
        if "toxic" in labels.columns
        else classifier
    )


class SitePriors:
    """Posterior quality estimates for all hosts and paths, fitted on rows with `site` and `evidence` columns.

    A site is the array [host, path], or any other hierarchy of `n_levels` names. Null is treated as a regular
    name, and duplicate rows are all counted. `base_rate` is the prior fraction of high-quality documents.
    """

    def __init__(self, df: DataFrame, base_rate: float, n_levels: int = 2) -> None:
        self.base_rate = base_rate
        text_prob = self._vote(col("evidence"))
        aggs = (
            count(text_prob).alias("n"),
            F.sum(text_prob).alias("good"),
            F.sum(text_prob * text_prob).alias("squares"),
        )
        site_stats = materialize(df.groupBy("site").agg(*aggs).filter("n > 0"))
        self.mean, second_moment = site_stats.agg(
            F.sum("good") / F.sum("n"), F.sum("squares") / F.sum("n")
        ).first()
        if self.mean is None:
            self.mean, second_moment = base_rate, base_rate**2

        self.strengths = []
        parent_stats = None
        for level in range(1, n_levels + 1):
            groups = site_stats.groupBy(F.slice("site", 1, level).alias("site")).agg(
                F.sum("n").alias("n"), F.sum("good").alias("good")
            )
            if parent_stats is None:
                groups = groups.withColumns(
                    {"expected": lit(self.mean), "lineage": array()}
                )
            else:
                groups = groups.withColumn(
                    "parent", F.slice("site", 1, level - 1)
                ).join(parent_stats, "parent")
            groups = materialize(
                groups.withColumn(
                    "lineage", concat("lineage", array(struct("n", "good")))
                )
            )
            strength = _estimate_prior_strength(groups, second_moment - self.mean**2)
            self.strengths.append(strength)
            posterior = _smoothed_mean(col("good"), col("n"), col("expected"), strength)
            parent_stats = groups.select(
                col("site").alias("parent"), posterior.alias("expected"), "lineage"
            )
        self.lineages = groups.select("site", "lineage")

    def judge(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the site `prior`, posterior `score` and `keep` flag (score >= `threshold`) to rows used in fitting.

        Priors are leave-one-out, so a row's own evidence is not counted twice.
        """
        text_prob = self._vote(col("evidence"))
        prior = lit(self.mean)
        for level, strength in enumerate(self.strengths):
            totals = get("lineage", level)
            n_others = coalesce(totals.n, lit(0)) - text_prob.isNotNull().cast("int")
            prior = _smoothed_mean(
                coalesce(totals.good, lit(0.0)) - coalesce(text_prob, lit(0.0)),
                n_others,
                prior,
                strength,
            )
        low, high = map(lit, PRIOR_RANGE)
        return (
            df.join(self.lineages, "site", "left")
            .withColumn("prior", least(greatest(prior, low), high))
            .withColumn("score", _posterior_probability(col("prior"), col("evidence")))
            .withColumn("keep", col("score") >= threshold)
            .drop("lineage")
        )

    def _vote(self, evidence: Column) -> Column:
        """Return the text-only quality probability. Text with no words gets null so it doesn't affect its site."""
        return when(
            evidence > EMPTY_TEXT_EVIDENCE,
            _posterior_probability(lit(self.base_rate), evidence),
        )


def url_site(url: Column) -> list[Column]:
    """Extract the lowercase host and first path directory from a URL. Missing components are null."""
    path = try_parse_url(url, lit("PATH"))
    return [
        lower(try_parse_url(url, lit("HOST"))),
        regexp_substr(path, lit("^/[^/]+/")),
    ]


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    site: Sequence[Column],
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `evidence`, `prior`, `score`, `toxicity` and a `keep` flag for every row.

    `site` gives the host and path columns. A row is kept if its score is at least `threshold` and its toxicity is at
    most MAX_TOXICITY. Text that is null or has no words is never kept. Null and duplicate ids are scored normally.
    """
    assessed = materialize(_with_evidence(docs, col("doc_id"), classifier, site))
    scored = SitePriors(assessed, classifier.base_rate, len(site)).judge(
        assessed, threshold
    )
    keep = (col("keep") & _is_non_toxic()).alias("keep")
    return scored.select(
        col("payload").alias("doc_id"), "evidence", "prior", "score", "toxicity", keep
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    site: Sequence[Column],
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their original columns.

    For most texts, no prior within PRIOR_RANGE can change the outcome. These still contribute to site priors,
    but are read twice instead of being materialized or shuffled. Only borderline rows are joined to their site.
    """
    assessed = _with_evidence(docs, struct("*"), classifier, site)
    always_passes, can_pass = (
        _posterior_probability(lit(prior), col("evidence")) >= threshold
        for prior in PRIOR_RANGE
    )
    is_borderline = can_pass & ~always_passes & _is_non_toxic()
    observations = materialize(
        assessed.withColumn("payload", when(is_borderline, col("payload")))
    )
    scored = SitePriors(observations, classifier.base_rate, len(site)).judge(
        observations.filter(is_borderline), threshold
    )
    return (
        assessed.filter(always_passes & _is_non_toxic())
        .select("payload.*")
        .union(scored.filter("keep").select("payload.*"))
    )


def _fit_signal_classifier(labelled: DataFrame, base_rate: float) -> QualityClassifier:
    signals = apply_arrow_udf(_compute_signal_lists, "array<double>", "text")
    examples = (
        labelled.withColumn("signals", signals)
        .groupBy("quality", "draw")
        .agg(F.min("signals").alias("signals"))
    )
    examples = examples.toArrow().sort_by(
        [("quality", "ascending"), ("draw", "ascending")]
    )

    is_positive = examples["quality"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        empty = np.zeros((len(SIGNALS), 0))
        return QualityClassifier(empty, empty, 0.0, PRIOR_RANGE[1])
    values = (
        examples["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )
    thresholds = np.quantile(
        values, np.linspace(0, 1, _THRESHOLDS_PER_SIGNAL + 2)[1:-1], axis=0
    ).T
    features = (values[:, :, None] > thresholds).reshape(len(values), -1)
    *weights, bias = _fit_logistic_regression(
        np.column_stack([features, np.ones(len(values))]), is_positive
    )
    sample_odds = is_positive.sum() / (~is_positive).sum()
    return QualityClassifier(
        thresholds,
        np.reshape(weights, thresholds.shape),
        bias - np.log(sample_odds),
        base_rate,
    )


def _with_evidence(
    docs: DataFrame,
    payload: Column,
    classifier: QualityClassifier,
    site: Sequence[Column],
) -> DataFrame:
    site_key = array(*(column.cast("string") for column in site))
    assessed = docs.select(
        payload.alias("payload"),
        site_key.alias("site"),
        classifier.assess("text").alias("assessed"),
    )
    return assessed.select("payload", "site", "assessed.*")


def _is_non_toxic() -> Column:
    return col("toxicity") <= MAX_TOXICITY


def _estimate_prior_strength(groups: DataFrame, variance: float) -> float:
    """Estimate a level's prior strength, as a pseudo-count of documents, by the method of moments.

    If text probabilities have variance v, the mean of a group of n has variance v (1 + (n - 1) / (strength + 1)) / n.
    """
    deviation = F.pow(col("good") - col("n") * col("expected"), 2) / col("n")
    excess, weight = (
        groups.filter("n > 1")
        .agg(F.sum(deviation - variance), F.sum(col("n") - 1))
        .first()
    )
    if not weight or excess <= 0:
        return STRENGTH_RANGE[1]
    return float(np.clip(variance * weight / excess - 1, *STRENGTH_RANGE))


def _smoothed_mean(
    total: Column, n: Column, prior_mean: Column, strength: float
) -> Column:
    return (total + strength * prior_mean) / (n + strength)


def _posterior_probability(prior: Column, evidence: Column) -> Column:
    return prior / (prior + (1 - prior) * exp(-evidence))


def _compute_signal_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * len(SIGNALS), compute_text_signals(texts).ravel()
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        hessian = scaled.T @ scaled + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (targets - predicted) - l2_penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights
