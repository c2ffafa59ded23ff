"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the `documents` schema. The first stage drops null or blank text and the second drops duplicate rows. Empty input
produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sitelink.llm.batches import use_small_batches
from sitelink.llm.exact import drop_exact_duplicates
from sitelink.llm.packing import pack_documents
from sitelink.llm.quality import drop_low_quality, fit_quality_classifier
from sitelink.llm.queries import (
    BYTE_TOKENIZER,
    END_OF_DOCUMENT,
    read_corpus_table,
    document_site,
)
from sitelink.llm.secrets import without_secrets
from sitelink.llm.simhash import drop_near_duplicates
from sitelink.llm.tokens import tokenizer_path
from sitelink.operators.scratch import discard, materialize, tidily


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that a classifier trained on `labels` flags as low quality or abusive."""
    use_small_batches(spark)
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, classifier, document_site())


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest id per cluster. Texts with no words form one cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    use_small_batches(spark)
    return docs.withColumn("text", without_secrets("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token ids and positions in 2048-token sequences. Null text is treated as empty."""
    use_small_batches(spark)
    chunks = pack_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT, window=2048
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = _run_and_materialize_stage(stage, spark, docs, sf_dir)
        discard(previous_docs)
    return docs


@tidily
def _run_and_materialize_stage(
    stage: Callable[..., DataFrame], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir))
