"""Parse keys and numbers from delimited strings such as ``0000000017_01`` or ``F/12/S``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from gangway.functions import ColumnOrName, as_column


def split_part(column: ColumnOrName, separator: str, index: int) -> Column:
    """Return the part at zero-based ``index``, or null if out of range. Empty parts stay empty."""
    if len(separator) != 1 or index < 1:
        return get(split(column, re.escape(separator), -1), index)
    # Fast path for single-character separators: avoids a regex and materializing every part.
    prefix_before, prefix_through = (
        substring_index(column, separator, n) for n in (index, index + 1)
    )
    return when(
        prefix_before != prefix_through, substring_index(prefix_through, separator, -1)
    )


def first_split_part(column: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return substring_index(column, separator, 1)


def string_prefix(column: ColumnOrName, length: int) -> Column:
    """Return the first ``length`` characters, or the whole string if it is shorter."""
    return substring(column, 1, length)


def parse_numeric_id(column: ColumnOrName) -> Column:
    """Strip underscores from an id and cast it to bigint; null unless 1 to 18 digits remain."""
    digits = replace(column, lit("_"), lit(""))
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def format_boolean(column: ColumnOrName) -> Column:
    """Format a boolean as the string ``True`` or ``False``, preserving nulls."""
    value = as_column(column)
    return when(value, "True").when(~value, "False")
