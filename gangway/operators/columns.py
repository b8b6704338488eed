"""Column selection, validation and reshaping."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, nanvl
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType, StructType

from gangway.functions import alias_columns


class InvalidTableError(ValueError):
    """Raised when a table fails validation. The message lists the offending columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InvalidTableError`` if any of the columns is missing."""
    existing = set(df.columns)
    if missing := [column for column in columns if column not in existing]:
        raise InvalidTableError(f"Absent columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``InvalidTableError`` if a column in ``schema`` is missing or has the wrong type."""
    require_columns(df, schema.names)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise InvalidTableError(f"Columns of the wrong type: {'; '.join(mismatches)}")


def require_non_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``InvalidTableError`` if any of the columns contains a null."""
    require_columns(df, columns)
    null_counts = df.agg(*(count_if(isnull(column)) for column in columns)).first()
    if errors := [
        f"{column} ({count})" for column, count in zip(columns, null_counts) if count
    ]:
        raise InvalidTableError(f"Columns with null values: {', '.join(errors)}")


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string and boolean columns, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BooleanType)
        and field.name not in excluded
    ]


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns, or in all columns by default."""
    selected = set(df.columns if columns is None else columns)
    return df.withColumns(
        {
            field.name: nanvl(field.name, lit(None).cast(field.dataType))
            for field in df.schema
            if field.name in selected
            and isinstance(field.dataType, DoubleType | FloatType)
        }
    )


def cast_to_float(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to 32-bit floats."""
    return df.withColumns({column: col(column).cast("float") for column in columns})


def select_features_and_target(
    df: DataFrame, row_key: str, features: Sequence[str], target: str
) -> DataFrame:
    """Select the row key, features and target into one DataFrame so that they stay aligned."""
    if target in features:
        raise InvalidTableError(f"The target {target} cannot also be a feature")
    require_columns(df, [row_key, *features, target])
    return df.select(row_key, *features, target)


def unpivot_columns(
    df: DataFrame, values: Mapping[str, Column], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value: the ``ids`` columns, ``column_name`` and ``value``.

    In long format, any number of columns can be aggregated with one scan and one shuffle.
    """
    wide_df = df.select(*ids, *alias_columns(values))
    return wide_df.unpivot(list(ids), list(values), "column_name", "value").dropna(
        subset="value"
    )


def unpivot_as_strings(
    df: DataFrame, columns: Iterable[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Cast mixed-type columns to strings and unpivot them. Booleans become "false" and "true"."""
    return unpivot_columns(
        df, {column: col(column).cast("string") for column in columns}, ids
    )
