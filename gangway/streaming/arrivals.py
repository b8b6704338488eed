"""Streaming ingestion of raw passenger CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gangway.runtime import materialize, run_concurrently
from gangway.sources.csv_lines import CsvLines, accepted_rows, rejected_lines
from gangway.sources.passenger_lists import MANIFEST_LAYOUT
from gangway.sources.workspace import Workspace
from gangway.streaming.runner import run_stream, read_table_stream


def stream_load_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spans_files: bool = True,
) -> DataFrame:
    """Ingest manifests into a typed table and a quarantine table, and return their union.

    A manifest must arrive complete, since its lines are parsed using its header. By default it may
    span source files, so each micro-batch reads all available data. If every manifest is contained
    in one file, ``spans_files=False`` processes a backlog in size-limited batches, so that a
    failure replays only one of them.
    """
    workspace = Workspace.open(spark, output_dir)
    passengers = workspace.result("arrived_passengers")
    quarantine = workspace.result("arrived_quarantine")

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(CsvLines(lines_df).judge(MANIFEST_LAYOUT))
        run_concurrently(
            spark,
            [
                lambda: passengers.append(accepted_rows(validated_df), batch_id),
                lambda: quarantine.append(rejected_lines(validated_df), batch_id),
            ],
        )

    stream_df = read_table_stream(
        spark, data_dir, "manifest_lines", divisible=not spans_files
    )
    run_stream(
        spark,
        stream_df.writeStream.foreachBatch(write_batch),
        workspace.progress_path("manifests"),
    )
    quarantine_schema = StructType.fromDDL(
        "line_id bigint, file_name string, reason string"
    )
    valid_df = passengers.read(MANIFEST_LAYOUT.schema)
    rejected_df = quarantine.read(quarantine_schema)
    combined_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(*quarantine_schema.names, *MANIFEST_LAYOUT.schema.names)
