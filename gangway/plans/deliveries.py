"""Jobs that ingest and score passenger data delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from gangway.learning.classifier import Classifier
from gangway.plans.prediction import score_passengers, train_ensemble
from gangway.plans.voting import write_predictions
from gangway.runtime import run_concurrently
from gangway.schema import ROW_ID, TABLE_SCHEMAS
from gangway.sources.csv_files import CsvFiles
from gangway.sources.delivered_files import file_id_from_path, unpack_files
from gangway.sources.passenger_lists import MANIFEST_LAYOUT
from gangway.sources.store import VersionedOutput
from gangway.sources.tables import read_table, table_path
from gangway.sources.workspace import Workspace

_OUTPUT_FEATURES = ("total_spending", "family_size")


def _write_delivered_files(data_dir: str, workspace: Workspace) -> str:
    with VersionedOutput(
        workspace.spark, workspace.result_path("delivered_files")
    ).writing() as files_dir:
        unpack_files(
            read_table(workspace.spark, data_dir, "passenger_files"), files_dir
        )
    return files_dir


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivered files to disk, and load them into one stored table of typed records."""
    workspace = Workspace.open(spark, output_dir)
    records_df = CsvFiles(spark, _write_delivered_files(data_dir, workspace)).records(
        MANIFEST_LAYOUT
    )
    typed_df = records_df.select(
        file_id_from_path("file_path"), "record_no", "record.*"
    )
    return workspace.result("delivered_passengers").replace(typed_df)


def score_csv_files(
    spark: SparkSession,
    files_path: str,
    model_path: str,
    predictions_path: str,
    single_file: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the records in a set of CSV files with a saved model, and write the predictions file.

    Records with a passenger ID are preprocessed as one dataset, ordered by file and record, so the
    result does not depend on how they are split across files. Any labels in the files are ignored.
    """
    workspace = Workspace.open(spark, output_dir, [files_path])
    classifier, csv_files = run_concurrently(
        spark,
        [
            lambda: Classifier.load(spark, model_path),
            lambda: CsvFiles(spark, files_path),
        ],
    )
    records_df = csv_files.records(MANIFEST_LAYOUT).select(
        ROW_ID, "file_path", "record_no", "record.*"
    )
    valid_df = workspace.stage("records").read_or_build(
        lambda: records_df.dropna(subset="passenger_id")
    )
    passengers_df = valid_df.select(*TABLE_SCHEMAS["test_passengers"].names)
    scored_df = score_passengers(
        passengers_df, classifier, workspace, *_OUTPUT_FEATURES
    )
    predictions_df = workspace.result("predictions").replace(
        valid_df.select(ROW_ID, "file_path", "record_no").join(scored_df, ROW_ID)
    )
    write_predictions(predictions_df, predictions_path, single_file)
    return predictions_df.drop(ROW_ID)


def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Train and save the five-model voting ensemble, then load it to score the delivered files."""
    workspace = Workspace.open(spark, output_dir)
    model_path, files_path = run_concurrently(
        spark,
        [
            lambda: train_ensemble(
                spark, table_path(data_dir, "train_passengers"), workspace.root
            ),
            lambda: _write_delivered_files(data_dir, workspace),
        ],
    )
    output_path = predictions_path or workspace.result_path("submission")
    scored_df = score_csv_files(
        spark, files_path, model_path, output_path, single_file, workspace.root
    )
    return scored_df.select(file_id_from_path("file_path"), "*").drop("file_path")
