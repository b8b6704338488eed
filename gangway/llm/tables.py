"""Helpers for reading corpus tables and locating the vocabulary files used by the jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from gangway.operators.columns import require_columns
from gangway.sources.tables import table_path

# Required columns for each table. Extra columns are allowed.
CORPUS_TABLES = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# The same vocabulary in the tokenizers and tiktoken file formats.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, CORPUS_TABLES[name])
    return df


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
