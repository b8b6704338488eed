"""Helpers for joining per-document decisions back to their rows without shuffling the text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from gangway.operators.lookup import Lookup

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
ROW_KEY = ["doc_id", "text_hash"]


def with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, nesting the input under ``row`` to avoid name collisions."""
    return df.select(
        col(id_col).alias("doc_id"),
        xxhash64(text_col).alias("text_hash"),
        col(text_col).alias("text"),
        struct("*").alias("row"),
    )


def join_decisions(keyed_df: DataFrame, decisions: Lookup, how: str) -> DataFrame:
    """Join the output of ``with_row_key`` to the ``decisions`` lookup on ``ROW_KEY``."""
    return decisions.join(keyed_df.drop("text"), ROW_KEY, how)
