"""Row-level column expressions for a passenger's family, cabin, age band and spending."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from gangway.functions.numeric import bucketize, row_sum
from gangway.functions.text import first_split_part, string_prefix, split_part
from gangway.functions.voting import encode_label
from gangway.learning import LABEL
from gangway.schema import SERVICES

# Length of the passenger id prefix that identifies the family.
FAMILY_WIDTH = 10

# Age bands are right-inclusive, so age 0 falls outside all of them.
AGE_EDGES = (0, 12, 17, 64, float("inf"))
AGE_BANDS = ("Child", "Teen", "Adult", "Senior")


def family_id(prefix_length: int = FAMILY_WIDTH) -> Column:
    return string_prefix("passenger_id", prefix_length).alias("family_id")


def group_key() -> Column:
    """Extract the travel group: the part of the passenger id before the first underscore."""
    return first_split_part("passenger_id", "_").alias("group_key")


def deck() -> Column:
    """Extract the deck from a ``deck/number/side`` cabin code."""
    return first_split_part("cabin", "/").alias("deck")


def cabin_part() -> Column:
    """Extract the side from a ``deck/number/side`` cabin code."""
    return split_part("cabin", "/", 2).alias("cabin_part")


def age_cat() -> Column:
    return bucketize("age", AGE_EDGES, AGE_BANDS).alias("age_cat")


def total_spending() -> Column:
    return row_sum(SERVICES).alias("total_spending")


def label() -> Column:
    return encode_label("transported").alias(LABEL)


def segment_columns(*flag_columns: str) -> dict[str, Column]:
    """Return the dimensions that reports segment by, plus any ``flag_columns``, as strings."""
    return {
        "home_planet": col("home_planet"),
        "destination": col("destination"),
        "deck": deck(),
        "cabin_part": cabin_part(),
        "age_cat": age_cat(),
        **{column: col(column).cast("string") for column in flag_columns},
    }
