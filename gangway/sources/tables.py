"""Readers for the passenger tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gangway.operators.columns import nan_to_null, require_schema
from gangway.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the declared columns of a Parquet table, converting NaN to null.

    The file schema is validated against the declared schema rather than overridden by it, because
    Spark would silently read a missing column as all null.
    """
    df = spark.read.parquet(path)
    require_schema(df, schema)
    return nan_to_null(df.select(*schema.names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``gangway.schema.TABLE_SCHEMAS``."""
    return read_validated_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name]
    )


def read_passenger_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both passenger tables, keyed by split (``train`` and ``test``)."""
    splits = ("train", "test")
    return {
        split: read_table(spark, data_dir, f"{split}_passengers") for split in splits
    }
