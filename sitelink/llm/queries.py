"""Queries that run the corpus operators on a dataset directory containing `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    format_string,
    lower,
    sha2,
    size,
)

from sitelink import storage
from sitelink.llm.exact import DuplicateLedger
from sitelink.llm.language import fit_language_model
from sitelink.llm.neighbours import NeighbourIndex
from sitelink.llm.packing import pack_documents
from sitelink.llm.quality import fit_quality_classifier, score_quality
from sitelink.llm.secrets import BASE_RULES, find_secret_spans, format_spans
from sitelink.llm.segmentation import PieceSampler
from sitelink.llm.simhash import near_duplicate_classes
from sitelink.llm.substrings import remove_repeated_passages
from sitelink.llm.tokens import tokenizer_path
from sitelink.operators.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the dataset directory."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def document_site() -> list[Column]:
    """Return the site columns. Documents have no URL, so `source` is used as the host and `lang` as the path."""
    return [col("source"), col("lang")]


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word spans duplicated in the corpus, and return word counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr(
        "vec_id as query_id", "embedding"
    )
    return NeighbourIndex(embeddings).search(queries, k=20, skip_own_id=True)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the spans matched by the base rules."""
    scanned = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", find_secret_spans("text").alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles and cluster by linking pairs within Hamming distance 4."""
    clusters = near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalised text."""
    ledger = DuplicateLedger(
        spark,
        storage.join(data_dir, "documents.parquet"),
        scratch_folder(spark, "ledger"),
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        ledger.catch_up()
        .groups()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each piece's position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT, window=2048
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "guess.lang as lang_pred", "guess.score", "guess.family"
    )


def sampled_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample SentencePiece ids for each document and check that they decode back to the original text."""
    sampler = PieceSampler(tokenizer_path(PIECE_MODEL))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id",
        sha2("text", 256).alias("digest"),
        sampler.encode("text", "doc_id").alias("ids"),
    )
    is_lossless = sha2(sampler.decode("ids"), 256).eqNullSafe(col("digest"))
    return encoded.select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_pieces"),
        is_lossless.alias("is_lossless"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and quality. The quality prior comes from other documents in its source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        docs,
        fit_quality_classifier(docs, read_corpus_table(spark, data_dir, "labels")),
        document_site(),
    )
