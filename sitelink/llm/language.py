"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM for two related
languages is trained only on their texts, so it learns what distinguishes them rather than what they share. Each SVM
is fitted in its own task, and prediction is a column expression that needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, when

from sitelink.llm.batches import to_struct_array, utf8_bytes, apply_arrow_udf
from sitelink.llm.sampling import stratified_sample
from sitelink.operators.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Finnic": ("et", "fi"),
    "Malayic": ("id", "ms"),
}

FEATURE_BITS = 12
_N_FEATURES = 1 << FEATURE_BITS
_BATCH_ROWS = 512

# Key of the top-level family classifier; the other classifiers are keyed by family name.
_ROOT = ""


class OneVsOneClassifier(NamedTuple):
    """One linear SVM per pair of `classes`, in `combinations` order. The last weight of each SVM is its bias."""

    classes: list[str]
    weights: np.ndarray

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each row, and a confidence from its smallest margin."""
        first, second = np.triu_indices(len(self.classes), 1)
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        margins[:, first, second] = (
            features @ self.weights[:, :-1].T + self.weights[:, -1]
        )
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(2 * margins.min(axis=2))) / 2
        best = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return (
            np.array(self.classes, object)[best],
            confidence[np.arange(len(best)), best],
        )


class LanguageModel(NamedTuple):
    """A top-level family classifier and one language classifier per family."""

    contests: dict[str, OneVsOneClassifier]

    def predict(self, text: Column | str) -> Column:
        """Classify the full text, returning a struct of `lang`, `family` and a `score` from 0 to 1.

        Returns 'und' with score 0 if the text is null or has no letters, or if the model is empty.
        Ties are broken alphabetically.
        """
        schema = "lang string, family string, score double"
        return apply_arrow_udf(
            self._predict, schema, _null_if_no_letters(text), max_rows=_BATCH_ROWS
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        langs, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.contests:
            rows = np.flatnonzero(texts.is_valid())
            features = _extract_features(texts.take(rows))
            families[rows], scores[rows] = self.contests[_ROOT].winners(features)
            for family in set(families[rows]):
                in_family = families[rows] == family
                langs[rows[in_family]], confidence = self.contests[family].winners(
                    features[in_family]
                )
                scores[rows[in_family]] *= confidence
        return to_struct_array(
            lang=pa.array(langs, pa.string()),
            family=pa.array(families, pa.string()),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    per_class: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 10.0,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling at most `per_class` texts per language and per family.

    Rows with no language label or no letters are skipped, duplicate texts count once, and other columns
    are ignored. `cost` is the SVM's C parameter, which trades off training error against margin width.
    """
    labelled = docs.select("lang", "text").filter(
        _null_if_no_letters("text").isNotNull()
    )
    sample = stratified_sample(labelled, "lang", per_class, col("text"))
    features = apply_arrow_udf(
        _extract_packed_features, "binary", "text", max_rows=_BATCH_ROWS
    )
    sample = materialize(sample.select("lang", "draw", features.alias("features")))

    family_lookup = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs = sorted(lang for (lang,) in sample.select("lang").distinct().collect())
    if not langs:
        return LanguageModel({})
    family_by_lang = {lang: family_lookup.get(lang, f"({lang})") for lang in langs}
    classes = {
        family: [lang for lang in langs if family_by_lang[lang] == family]
        for family in family_by_lang.values()
    }
    classes[_ROOT] = sorted(classes)

    pair_labels = [
        {"contest": classifier, "duel": pair_index, "sign": sign, "lang": lang}
        for classifier, names in classes.items()
        for pair_index, pair in enumerate(combinations(names, 2))
        for sign, name in zip((1, -1), pair)
        for lang in (classes[name] if classifier == _ROOT else [name])
    ]
    weights = {
        classifier: np.zeros((comb(len(names), 2), _N_FEATURES + 1))
        for classifier, names in classes.items()
    }
    if pair_labels:
        rank = row_number().over(
            Window.partitionBy("contest", "duel", "sign").orderBy("draw", "lang")
        )
        examples = sample.join(
            docs.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels)), "lang"
        )
        by_pair = (
            examples.withColumn("place", rank)
            .filter(col("place") <= per_class)
            .groupBy("contest", "duel")
        )
        fitted = by_pair.applyInArrow(
            lambda rows: _fit_pairwise_classifier(rows, cost),
            "contest string, duel long, weights binary",
        )
        for svm in fitted.collect():
            weights[svm.contest][svm.duel] = np.frombuffer(svm.weights)
    return LanguageModel(
        {
            classifier: OneVsOneClassifier(names, weights[classifier])
            for classifier, names in classes.items()
        }
    )


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, max_epochs: int = 50
) -> np.ndarray:
    """Return the weights and bias that minimise the hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    bias = 0.0
    duals = np.zeros(len(labels))
    hessian_diag = np.einsum("nd,nd->n", features, features) + 1
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        gradients = labels * (features @ weights + bias) - 1
        active_set = np.flatnonzero(
            ((gradients < -0.01) & (duals < cost)) | ((gradients > 0.01) & (duals > 0))
        )
        if not len(active_set):
            break
        for row in rng.permutation(active_set):
            gradient = labels[row] * (features[row] @ weights + bias) - 1
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            duals[row] += delta
            weights += float(delta * labels[row]) * features[row]
            bias += delta * labels[row]
    return np.append(weights, bias).astype(np.float64)


def _fit_pairwise_classifier(examples: pa.Table, cost: float) -> pa.Table:
    examples = examples.sort_by([("sign", "ascending"), ("place", "ascending")])
    features = (
        utf8_bytes(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _N_FEATURES)
    )
    weights = fit_linear_svm(features, examples["sign"].to_numpy(), cost)
    return (
        examples.select(["contest", "duel"])
        .slice(0, 1)
        .append_column("weights", [[weights.tobytes()]])
    )


def _null_if_no_letters(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(r"\p{L}"), text)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of the relative frequencies of hashed byte bigrams and trigrams."""
    data, bounds = utf8_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), "  ", ""
        )
    )
    data = np.pad(data, (0, 2)).astype(np.uint32)
    bigrams = data[:-2] << 8 | data[1:-1]
    row_offsets = np.repeat(np.arange(len(texts)) * _N_FEATURES, np.diff(bounds))
    counts = np.zeros(len(texts) * _N_FEATURES + 1)
    for ngrams in bigrams | 1 << 24, bigrams << 8 | data[2:]:
        buckets = row_offsets + (ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS)
        # Discard n-grams that start in a text's trailing padding, as they would overlap the next text.
        buckets[bounds[1:] - 1] = buckets[bounds[1:] - 2] = len(counts) - 1
        counts += np.bincount(buckets, minlength=len(counts))
    counts = counts[:-1].reshape(-1, _N_FEATURES).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in _extract_features(texts)], pa.binary())
