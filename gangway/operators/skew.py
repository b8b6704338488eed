"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gangway.runtime import create_small_df
from gangway.settings import HOT_KEY_ROWS

# Only the most frequent keys are treated as hot. Any other key holds under 1/10,000 of all
# rows, and goes through the regular shuffle with the same result.
MAX_HOT_KEYS = 10_000

SALT_COLUMN = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-size hash of the key. A collision only makes a cold key count as hot."""
    return xxhash64(*keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``key_hash`` of each hot key to its row count."""
    hot_keys_df = (
        df.groupBy(key_hash(keys))
        .count()
        .where(col("count") > HOT_KEY_ROWS.value(df.sparkSession))
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return dict(hot_keys_df.collect())


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join, as an extra join key that splits hot keys.

    A hot key's rows in ``skewed_df`` are salted by a hash of ``spread_by``, and its rows in
    ``other_df`` are replicated once per salt value. Other keys have a single salt value and are not
    replicated. The salt depends only on a row's values, so it is stable across task retries.
    """
    spark = skewed_df.sparkSession
    rows_per_salt = HOT_KEY_ROWS.value(spark)
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = create_small_df(
        spark,
        [
            (hashed_key, min(math.ceil(count / rows_per_salt), max_salts))
            for hashed_key, count in find_hot_keys(skewed_df, keys).items()
        ],
        "_hot_key bigint, _slices int",
    )
    num_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.withColumn("_hot_key", key_hash(keys))
        return (
            hashed_df.join(broadcast(hot_keys_df), "_hot_key", "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_hot_key", "_slices")
        )

    key_casts = {key: col(key).cast(skewed_df.schema[key].dataType) for key in keys}
    return (
        add_salt(skewed_df, pmod(F.hash(*spread_by), num_salts)),
        add_salt(
            other_df.withColumns(key_casts), explode(sequence(lit(0), num_salts - 1))
        ),
    )
