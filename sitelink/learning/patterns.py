"""Cross-fitted logistic regression on binary features.

With k binary features there are at most 2^k patterns, regardless of row count. Training only needs the label
counts per pattern, which take one pass to compute, and scoring is a column expression. The counts are
integers, so scores don't depend on partitioning or row order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, get, lit, pmod, when, xxhash64

from sitelink import storage
from sitelink.session import run_concurrently

N_FOLDS = 3
MAX_FEATURES = 16

# L2 penalty, divided by the number of training rows so that it weakens as labels are added.
_REGULARIZATION_ROWS = 1.0


def encode_feature_bitmask(features: Mapping[str, Column]) -> Column:
    """Encode the features as a bitmask, with the first in the least significant bit. Null counts as false."""
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"at most {MAX_FEATURES} features keep the table of patterns small"
        )
    return sum(
        when(feature, 1 << bit).otherwise(0)
        for bit, feature in enumerate(features.values())
    ).alias("pattern")


def assign_fold(group_column: str) -> Column:
    """Assign a fold by hashing the group column. Rows in a group share a fold to prevent label leakage."""
    return pmod(xxhash64(group_column), lit(N_FOLDS)).cast("int").alias("fold")


@dataclass(frozen=True)
class PatternClassifier:
    """One model per fold, each trained on the labels of all the other folds."""

    models: Sequence[LogisticRegressionModel]

    @classmethod
    def fit(cls, examples: DataFrame, n_features: int) -> "PatternClassifier":
        """Train on rows of `fold`, `pattern` and `label`, skipping unlabelled rows."""
        labelled = examples.where("label is not null").selectExpr(
            "fold", "pattern", "double(label) as label"
        )
        counts = (
            labelled.groupBy("fold", "pattern", "label").count().toArrow().to_pandas()
        )

        # Two pseudo-observations, an all-true positive and an all-false negative, allow fitting without labels.
        prior = pd.DataFrame(
            {"pattern": [2**n_features - 1, 0], "label": [1.0, 0.0], "count": [1, 1]}
        )

        def fit_fold(held_out_fold: int) -> LogisticRegressionModel:
            train_counts = pd.concat(
                [counts[counts["fold"] != held_out_fold].drop(columns="fold"), prior]
            )
            totals = train_counts.groupby(["pattern", "label"], as_index=False).sum()
            train_df = examples.sparkSession.createDataFrame(
                pa.Table.from_pandas(totals)
            ).coalesce(1)
            estimator = LogisticRegression(
                weightCol="count",
                regParam=_REGULARIZATION_ROWS / totals["count"].sum(),
                standardization=False,
                tol=1e-3,
            )
            return estimator.fit(_with_features(train_df, n_features))

        return cls(
            run_concurrently(*(partial(fit_fold, fold) for fold in range(N_FOLDS)))
        )

    @classmethod
    def load(cls, folder: str) -> "PatternClassifier":
        """Load the per-fold models from `folder`."""
        return cls(
            [
                LogisticRegressionModel.load(_model_path(folder, fold))
                for fold in range(N_FOLDS)
            ]
        )

    def save(self, folder: str) -> None:
        """Save the per-fold models to `folder`, overwriting existing ones."""
        writers = (model.write().overwrite() for model in self.models)
        run_concurrently(
            *(
                partial(writer.save, _model_path(folder, fold))
                for fold, writer in enumerate(writers)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `confidence_score` to rows of `fold` and `pattern`."""
        log_odds = get(array(*map(_log_odds, self.models)), "fold")
        return df.withColumn("confidence_score", 1 / (1 + exp(-log_odds)))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and mean squared error of `confidence_score` against `label`.

    There is at most one distinct score per fold and pattern, so the scores can be ranked in a single partition.
    """
    score_counts = (
        scored.where("label is not null")
        .groupBy("confidence_score")
        .agg(
            expr("double(count_if(label)) as n_true"),
            expr("double(count_if(not label)) as n_false"),
        )
    )
    n_negatives_below = (
        F.sum("n_false").over(Window.orderBy("confidence_score")) - col("n_false") / 2
    )
    return score_counts.withColumn("n_beaten", n_negatives_below).selectExpr(
        "bigint(zeroifnull(sum(n_true + n_false))) as n_labelled",
        "try_divide(sum(n_true * n_beaten), sum(n_true) * sum(n_false)) as roc_auc",
        "sum(n_true * pow(1 - confidence_score, 2) + n_false * pow(confidence_score, 2))"
        " / sum(n_true + n_false) as mean_squared_error",
    )


def _log_odds(model: LogisticRegressionModel) -> Column:
    terms = (
        f"{weight!r}D * getbit(pattern, {bit})"
        for bit, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return expr(" + ".join(terms)) + model.intercept


def _with_features(patterns: DataFrame, n_features: int) -> DataFrame:
    bits = expr(
        f"transform(sequence(0, {n_features - 1}), bit -> double(getbit(pattern, bit)))"
    )
    return patterns.withColumn("features", array_to_vector(bits))


def _model_path(folder: str, fold: int) -> str:
    return storage.join(folder, f"fold-{fold}")
