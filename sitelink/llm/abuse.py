"""Lexicon-based toxicity scoring for the quality classifier, since abusive text can still be well formed.

Word stems that are much more frequent in abusive text are learned from labelled examples in any language.
Texts are then scored with multinomial naive Bayes: each occurrence of such a stem raises the score and every
other word lowers it slightly, so a single word does not flag a long document.

An *occurrence* is a bigram of a word and its preceding word. Occurrences are deduplicated so that duplicate
documents and repeated lines are not counted as independent evidence.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    left,
    lit,
    log,
    when,
)

from sitelink.llm.batches import bounds_to_parent_indices, slice_batches
from sitelink.llm.words import Words, xxh64
from sitelink.operators.scratch import materialize, scratch_scope

# A stem is a word prefix of one of these lengths. Words have a trailing space, so a stem can also be a whole word.
STEM_LENGTHS = range(4, 13)

# Minimum abusive-to-civil frequency ratio and log-likelihood ratio for a stem to be considered abusive.
MIN_RATE_RATIO = 5.0
MIN_SIGNIFICANCE = 16.0

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…"


class AbuseLexicon(NamedTuple):
    """A prefix-free set of stems, with log-odds weights for each stem and for words that match no stem."""

    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    other_weight: float = 0.0
    bias: float = 0.0

    def toxicity(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is abusive, or 0 if it is null or matches no stem."""
        if not self.stems:
            return np.zeros(len(texts))
        tokens = _WordOccurrences(texts)
        weights = np.zeros(len(tokens.words))
        for length in set(map(len, self.stems)):
            stem_ids = pc.index_in(
                pc.utf8_slice_codeunits(tokens.words, 0, length), pa.array(self.stems)
            )
            weights = np.maximum(
                weights, pa.array(self.weights).take(stem_ids).fill_null(0).to_numpy()
            )

        is_match = weights[tokens.word] > 0
        text_ids, word_ids, _ = np.unique(
            [ids[is_match] for ids in (tokens.text, tokens.word, tokens.before)], axis=1
        )
        other_score = (
            np.bincount(tokens.text[~is_match], minlength=len(texts))
            * self.other_weight
        )
        stem_score = np.bincount(text_ids, weights[word_ids], len(texts))
        return np.where(
            stem_score > 0,
            (1 + np.tanh((self.bias + stem_score + other_score) / 2)) / 2,
            0.0,
        )


@scratch_scope()
def fit_abuse_lexicon(
    examples: DataFrame, base_rate: float, max_stems: int = 20_000
) -> AbuseLexicon:
    """Fit a lexicon on `text` and a `toxic` label (0 or 1). `base_rate` is the prior probability of abuse.

    Keeps at most the `max_stems` most significant stems. Returns an empty lexicon if either class has no words.
    """
    occurrences = examples.select("text", "toxic").mapInArrow(
        _emit_occurrence_rows, "word string, before int, toxic boolean"
    )
    class_counts = count_if("toxic").alias("abusive"), count_if(~col("toxic")).alias(
        "civil"
    )
    words = materialize(occurrences.distinct().groupBy("word").agg(*class_counts))
    n_abusive, n_civil = words.agg(F.sum("abusive"), F.sum("civil")).first()
    if not n_abusive or not n_civil:
        return AbuseLexicon()

    stem = explode(
        array_distinct(array(*(left("word", lit(length)) for length in STEM_LENGTHS)))
    )
    stems = (
        words.withColumn("stem", stem)
        .groupBy("stem")
        .agg(*(F.sum(n).alias(n) for n in ("abusive", "civil")))
    )
    share = n_abusive / (n_abusive + n_civil)
    # Add-one smoothing keeps the ratio finite for stems that appear in no civil example.
    rate_ratio = (col("abusive") + 1) / (col("civil") + 1) * n_civil / n_abusive
    significance = _log_likelihood_ratio_term(
        col("abusive"), share
    ) + _log_likelihood_ratio_term(col("civil"), 1 - share)
    candidates = stems.filter(
        (rate_ratio >= MIN_RATE_RATIO) & (significance >= MIN_SIGNIFICANCE)
    )
    ranked = candidates.orderBy(
        significance.desc(), F.length("stem").desc(), "stem"
    ).limit(max_stems)

    selected, seen_prefixes = {}, set()
    for row in ranked.withColumn("weight", log(rate_ratio)).collect():
        prefixes = {row.stem[:length] for length in STEM_LENGTHS}
        if row.stem not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[row.stem] = row
            seen_prefixes |= prefixes
    other_abusive = (n_abusive + 1 - sum(row.abusive for row in selected.values())) / (
        n_abusive + 1
    )
    other_civil = (n_civil + 1 - sum(row.civil for row in selected.values())) / (
        n_civil + 1
    )
    weights = tuple(row.weight for row in selected.values())
    other_weight = math.log(other_abusive / other_civil)
    bias = math.log(base_rate / (1 - base_rate))
    return AbuseLexicon(tuple(selected), weights, other_weight, bias)


class _WordOccurrences:
    """Parallel index arrays with one entry per token.

    `text` indexes the input texts. `word` and `before` index the `words` vocabulary for the token and its
    predecessor; `before` is -1 at the start of a text.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = Words(texts)
        encoded = tokens.flat.dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary), _PUNCTUATION
        ).dictionary_encode()
        self.words = pc.binary_join_element_wise(normalized.dictionary, "", " ")
        self.text = bounds_to_parent_indices(tokens.bounds)
        self.word = normalized.indices.take(encoded.indices).to_numpy()
        self.before = np.where(
            np.diff(self.text, prepend=-1) == 0, np.roll(self.word, 1), -1
        )


def _emit_occurrence_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct occurrences in each slice of examples, with the preceding word hashed."""
    for examples in slice_batches(batches, "text"):
        tokens = _WordOccurrences(examples["text"])
        hashes = np.append(xxh64(tokens.words).astype(np.int32), np.int32(0))
        is_toxic = examples["toxic"].to_numpy() == 1
        table = pa.table(
            {
                "word": tokens.word,
                "before": hashes[tokens.before],
                "toxic": is_toxic[tokens.text],
            }
        )
        table = table.group_by(table.column_names, use_threads=False).aggregate([])
        yield from table.set_column(
            0, "word", tokens.words.take(table["word"])
        ).to_batches()


def _log_likelihood_ratio_term(observed: Column, class_share: float) -> Column:
    """Return one class's log-likelihood ratio term. The null hypothesis is that stem and class are independent."""
    expected = (col("abusive") + col("civil")) * class_share
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
