"""End-to-end tests from raw passenger data to prediction files, via jobs and the CLI."""

import csv
from pathlib import Path

import pytest

from gangway import cli
from gangway.plans import matrices
from gangway.schema import CSV_NAMES, SERVICES
from gangway.sources.store import Table
from gangway.sources.tables import read_table
from tests.helpers import values


def export_passenger_list(spark, data_dir, table_name, path):
    pdf = (
        read_table(spark, data_dir, table_name)
        .orderBy("row_id")
        .drop("row_id")
        .toPandas()
    )
    pdf.rename(columns=CSV_NAMES).to_csv(path, index=False)
    return list(pdf.passenger_id)


def run(capsys, *arguments):
    cli.main([str(argument) for argument in arguments])
    return capsys.readouterr().out.strip()


def read_single_csv(path):
    return list(csv.reader(Path(path).read_text().splitlines()))


def test_cli_reads_csv_inputs_and_writes_single_csv(spark, small_dir, tmp_path, capsys):
    train_csv = tmp_path / "train.csv"
    test_csv = tmp_path / "test.csv"
    output_dir = tmp_path / "out"
    export_passenger_list(spark, small_dir, "train_passengers", train_csv)
    test_ids = export_passenger_list(spark, small_dir, "test_passengers", test_csv)
    common_args = ["--test", test_csv, "--output", output_dir, "--single-file"]
    train_args = ["--trials", 1, "--folds", 2, "--max-trees", 2]
    train_args += ["--neighbours", 2, "--impute", *SERVICES]

    header, *records = read_single_csv(
        run(capsys, "predict", "--train", train_csv, *common_args, *train_args)
    )
    assert header == ["PassengerId", "Transported"]
    assert [passenger_id for passenger_id, _ in records] == test_ids
    assert {prediction for _, prediction in records} == {"True", "False"}
    assert read_single_csv(
        run(capsys, "score", "--model", output_dir / "model", *common_args)
    ) == [header, *records]
    for stage in ("filled_train", "filled_test"):
        for stage_dir in output_dir.glob(f"stages/*/{stage}"):
            imputed = Table(spark, str(stage_dir)).read().toPandas()
            assert imputed.age.isna().any()
            # The mean of two integer amounts is a multiple of 0.5, so any other value
            # must be the column-mean fallback.
            assert imputed.spa[imputed.spa % 0.5 != 0].nunique(dropna=False) <= 1


def test_scoring_with_saved_layout_does_not_require_training_data(
    spark, odd_dir, tmp_path
):
    layout = matrices.MatrixLayout(matrices.MATRIX_FEATURES, ["cabin_part_s"], 10)
    layout.save(spark, f"{tmp_path}/layout")
    (tmp_path / "test_passengers.parquet").symlink_to(
        f"{odd_dir}/test_passengers.parquet"
    )
    matrix = matrices.build_scoring_matrix(
        spark, str(tmp_path), layout_path=f"{tmp_path}/layout"
    )
    assert set(values(matrix, "cabin_part_p", "cabin_part_s")) == {(0, 0), (0, 1)}
