"""Label encoding, decision thresholds and weighted soft voting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from gangway.functions import ColumnOrName, as_column
from gangway.functions.numeric import sum_columns, known_number

# Logged probabilities often average to exactly 0.5; floating-point error must not break the tie.
TIE_MARGIN = 1e-9


def encode_label(column: ColumnOrName) -> Column:
    """Encode a boolean label as 1 or 0."""
    return as_column(column).cast("int")


def decode_label(column: ColumnOrName) -> Column:
    """Return true for a prediction of 1, and false for anything else, including null."""
    return as_column(column).eqNullSafe(1)


def is_correct(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Check whether a 0/1 or boolean prediction matches the label. Null counts as incorrect."""
    return coalesce(encode_label(prediction) == encode_label(label), lit(False))


def member_column(member: str) -> str:
    """Return the column name for an ensemble member's positive-class probability."""
    return f"p_{member}"


def weighted_mean_probability(weights: Mapping[str, float | Column]) -> Column:
    """Return the weighted mean of the ensemble members' probabilities.

    Members with a missing probability are excluded from both the numerator and the denominator.
    The result is null when the remaining weights sum to zero.
    """
    weighted_terms, effective_weights = [], []
    for member, weight in weights.items():
        probability = known_number(member_column(member))
        weighted_terms.append(coalesce(probability * weight, lit(0.0)))
        effective_weights.append(when(probability.isNotNull(), weight).otherwise(0.0))
    return try_divide(sum_columns(weighted_terms), sum_columns(effective_weights))


def is_positive_vote(probability: ColumnOrName) -> Column:
    """Return true if the probability exceeds 0.5 by more than ``TIE_MARGIN``; false for null."""
    return coalesce(as_column(probability) - 0.5 > TIE_MARGIN, lit(False))
