"""Corpus pipeline: filter toxic text, remove near-duplicates, decontaminate and tokenize.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
The data directory provides the toxicity labels and the benchmark. Usage:

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from gangway.llm.byte_bpe import BytePairCodec, with_token_ids
from gangway.llm.decontamination import drop_contaminated
from gangway.llm.queries import TOXICITY_THRESHOLD, fit_toxicity_model
from gangway.llm.simhash import SimHash, drop_near_duplicates
from gangway.llm.tables import RANK_FILE, read_corpus_table, vocabulary_path
from gangway.llm.toxicity import drop_toxic
from gangway.llm.workers import sanitize_text
from gangway.session import get_or_create_session
from gangway.sources.tables import table_path
from gangway.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labelled documents and drop those classified as toxic. No-op without labels."""
    return drop_toxic(docs, fit_toxicity_model(docs, data_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Null texts and texts with no words form a single group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    ``round_trips`` indicates whether decoding the ids reproduces the text. Existing columns with
    any of these three names are overwritten; all others are preserved.
    """
    codec = BytePairCodec.load(vocabulary_path(RANK_FILE))
    sanitized_df = docs.select(
        struct("*").alias("row"), sanitize_text("text").alias("text")
    )
    output_struct = (
        col("row")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("bigint"))
        .withField("round_trips", col("decoded") == col("text").cast("binary"))
    )
    tokenized_df = with_token_ids(sanitized_df, codec, decoded=True)
    return tokenized_df.select(output_struct.alias("row")).select("row.*").drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each stage's output as Parquet.

    A rerun with the same ``output_dir`` and unchanged inputs resumes after the last completed stage.
    """
    input_paths = [
        table_path(data_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    workspace = Workspace.open(spark, output_dir, input_paths)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(name).read_or_build(
            partial(stage, spark, docs, data_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="give the same folder again to resume")
    encoded_df = run(
        get_or_create_session("corpus_pipeline"), **vars(parser.parse_args())
    )
    print(encoded_df.inputFiles()[0].rpartition("/")[0])


if __name__ == "__main__":
    main()
