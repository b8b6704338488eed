"""Jobs that run each operator on a data directory with production parameters."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from gangway.llm.backoff import backoff_scores
from gangway.llm.byte_bpe import BytePairCodec, with_token_ids
from gangway.llm.decontamination import LeakSearchConfig, with_leaked_items
from gangway.llm.licenses import with_licenses
from gangway.llm.main_text import with_main_text
from gangway.llm.ragged import Ragged
from gangway.llm.simhash import SimHash, near_duplicate_components
from gangway.llm.tables import (
    RANK_FILE,
    TOKENIZER_FILE,
    read_corpus_table,
    vocabulary_path,
)
from gangway.llm.token_counts import MergeTable, with_token_count
from gangway.llm.token_files import (
    TokenizersEncoder,
    SequenceLayout,
    read_token_files,
    write_token_files,
)
from gangway.llm.top_k import quantize_vector, top_inner_products
from gangway.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from gangway.llm.workers import sliced_udf, sanitize_text
from gangway.runtime import resolve_output_dir

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document grants and the most restrictive terms among them."""
    scanned_df = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", "license", "license_terms", "licenses", "license_sentences"
    )


def score_with_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model. Unusual text has high perplexity."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every 100th embedding, excluding itself.

    Vectors are quantized in steps of 1/1024.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors_df.where(col("vec_id") % 100 == 0), vectors_df, k)


def _checksums(lists: pa.Array) -> pa.Array:
    ids = Ragged.of_lists(lists)
    return pa.array(
        [zlib.crc32(ids.row(i).astype("<u4")) for i in range(len(ids))], pa.int64()
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    layout: SequenceLayout = SequenceLayout(end_id=2),
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document.

    ``ids_crc32`` is computed over a document's token ids, including the end id, encoded as
    little-endian 32-bit integers.
    """
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    encoder = TokenizersEncoder(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), tokens_dir, encoder, layout
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id",
        "start",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sliced_udf(spark, _checksums, "bigint")(col("token_ids")).alias("ids_crc32"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    merges = MergeTable.load(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return with_token_count(
        read_corpus_table(spark, data_dir, "documents"), merges
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_toxicity_model(documents_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the labels in ``data_dir``, holding out a deterministic 25% for evaluation."""
    labels_df = read_corpus_table(documents_df.sparkSession, data_dir, "labels")
    return train_toxicity(documents_df, labels_df.where(~_is_held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return with_toxicity(
        documents_df, fit_toxicity_model(documents_df, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), SimHash()
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE, hashing the ids and decoded text to compare runs."""
    codec = BytePairCodec.load(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded_df = with_token_ids(
        read_corpus_table(spark, data_dir, "documents"), codec, decoded=True
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the item ids and edit distances."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    flagged_df = with_leaked_items(
        documents_df,
        read_corpus_table(spark, data_dir, "benchmark"),
        LeakSearchConfig(),
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        col("leaks.edit_distance").alias("edit_distances"),
    )
