"""Load and validate raw passenger CSV files with varying schemas and malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from gangway.runtime import materialize, run_concurrently
from gangway.schema import CSV_NAMES
from gangway.sources.csv_lines import CsvLines, accepted_rows, rejected_lines
from gangway.sources.passenger_lists import MANIFEST_LAYOUT
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace


def load_manifest_lines(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate the lines, overwrite the ``passengers`` and ``quarantine`` tables, and return the former."""
    validated_df = materialize(CsvLines(lines_df).judge(MANIFEST_LAYOUT))
    passengers, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.result("passengers").replace(accepted_rows(validated_df)),
            lambda: workspace.result("quarantine").replace(
                rejected_lines(validated_df)
            ),
        ],
    )
    return passengers


def load_manifest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all manifests into one typed table and quarantine malformed lines with a reject reason."""
    lines_df = read_table(spark, data_dir, "manifest_lines")
    return load_manifest_lines(lines_df, Workspace.open(spark, output_dir))


def manifest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-file counts of accepted lines, rejected lines by reason, and duplicate ids."""
    report_df = CsvLines(read_table(spark, data_dir, "manifest_lines")).load_report(
        MANIFEST_LAYOUT
    )
    has_label = array_contains("header", CSV_NAMES["transported"]).eqNullSafe(True)
    return report_df.withColumn("header", has_label).withColumnRenamed(
        "header", "has_label"
    )


def infer_manifest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    return CsvLines(read_table(spark, data_dir, "manifest_lines")).field_types()
