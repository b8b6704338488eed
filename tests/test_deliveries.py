"""Tests for loading and scoring delivered CSV files, with Python's csv module as the reference.

The edge-case files are synthetic, and one is malformed.
"""

import csv
import io
import random
import re

import pandas as pd
import pytest

from gangway.plans import deliveries
from gangway.schema import CSV_NAMES, MEASURES, SERVICES
from tests.odd_tables import write_tables

NULL_TOKENS = {"", "#N/A N/A"} | set(
    """NA N/A n/a NaN nan -NaN -nan NULL null None <NA> #NA #N/A
    1.#IND -1.#IND 1.#QNAN -1.#QNAN""".split()
)


def reference_value(column, text):
    if text in NULL_TOKENS:
        return None
    if column in ("cryo_sleep", "vip", "transported"):
        return {"true": True, "false": False}.get(text.lower())
    if column in MEASURES:
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            else None
        )
    return text


def reference_records(data_dir):
    files = pd.read_parquet(f"{data_dir}/passenger_files.parquet").sort_values(
        "file_id"
    )
    for file_id, content in zip(files.file_id, files.content):
        rows = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
        header = next(rows, [])
        for record_no, fields in enumerate(rows, 1):
            raw_values = dict(reversed(list(zip(header, fields))))
            parsed_values = (
                reference_value(column, raw_values.get(name, ""))
                for column, name in CSV_NAMES.items()
            )
            yield file_id, record_no, *parsed_values


def awkward_file(seed):
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r\n",
        "\ra",
        "\\",
        "#",
        "é",
        "7",
        "NA",
        "True",
    ]
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writers = [
        csv.writer(buffer, quoting=quoting, lineterminator=eol)
        for eol in ("\n", "\r\n")
    ]
    writers = rng.sample(writers, rng.randint(1, 2))
    writers[0].writerow(
        rng.sample(["Name", "Name", "Cabin", "Age", "VIP", "name", ""], 5)
    )
    for _ in range(60):
        field_sizes = rng.choices(range(4), k=rng.randrange(8))
        rng.choice(writers).writerow(
            "".join(rng.choices(fragments, k=n)) for n in field_sizes
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def write_passenger_files(data_dir, contents):
    rows = [
        {"file_id": file_id, "file_name": "a.csv", "content": text}
        for file_id, text in contents
    ]
    return write_tables(data_dir, {"passenger_files": rows})


def test_sample_files_match_python_csv_reader(spark, medium_dir):
    loaded_df = deliveries.load_csv_files(spark, medium_dir)
    assert loaded_df.columns == ["file_id", "record_no", *CSV_NAMES]
    assert sorted(loaded_df.collect()) == list(reference_records(medium_dir))


def test_edge_case_files_are_written_verbatim_and_loaded(spark, tmp_path):
    contents = ["", "Name", "\n\r\nName\n \n\n#last", 'Name\n"open\nx,"y"z', "\ufeff"]
    contents += ["Age\n1e3\n 1", *map(awkward_file, range(30))]
    data_dir = write_passenger_files(tmp_path / "data", enumerate(contents, -3))
    loaded_df = deliveries.load_csv_files(spark, data_dir, f"{tmp_path}/out")
    written_files = sorted(tmp_path.glob("out/delivered_files/*/*.csv"))
    assert [file.read_bytes().decode() for file in written_files] == contents
    well_formed_records = [
        record for record in reference_records(data_dir) if record[0] != 0
    ]
    assert (
        sorted(map(tuple, loaded_df.where("file_id <> 0").collect()))
        == well_formed_records
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert deliveries.load_csv_files(
        spark, write_passenger_files(tmp_path, [])
    ).isEmpty()


@pytest.fixture(scope="module")
def scoring(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scoring")
    scored_df = deliveries.score_delivered_files(
        spark, medium_dir, str(output_dir), f"{output_dir}/p.csv", single_file=True
    )
    columns = ["file_id", "record_no", *CSV_NAMES]
    records = pd.DataFrame(reference_records(medium_dir), columns=columns).dropna(
        subset="passenger_id"
    )
    return (
        output_dir,
        records.reset_index(),
        scored_df.orderBy("file_id", "record_no").toPandas(),
    )


def test_every_record_is_scored_and_written_to_output_file(scoring):
    output_dir, records, scored = scoring
    assert list(scored.passenger_id) == list(records.passenger_id)
    assert not scored.isna().any(axis=None)
    family_ids = records.passenger_id.str[:10]
    assert list(scored.family_size) == list(family_ids.map(family_ids.value_counts()))
    spending = records[list(SERVICES)].sum(axis=1, skipna=False).dropna()
    assert list(scored.total_spending[spending.index]) == list(spending)
    labels = records.transported.dropna()
    assert 0.75 <= (scored.transported[labels.index] == labels).mean() <= 0.9

    written = pd.read_csv(output_dir / "p.csv", dtype={"PassengerId": str})
    assert list(written.PassengerId) == list(scored.passenger_id)
    assert list(written.Transported) == list(scored.probability > 0.5)


def test_predictions_are_independent_of_labels_and_file_boundaries(
    spark, scoring, tmp_path
):
    output_dir, records, scored = scoring
    relabeled = (
        records[list(CSV_NAMES)].assign(transported=True).rename(columns=CSV_NAMES)
    )
    (tmp_path / "files").mkdir()
    for start in range(0, len(records), 777):
        relabeled[start : start + 777].to_csv(
            tmp_path / f"files/{start:06}.csv", index=False
        )
    rescored_df = deliveries.score_csv_files(
        spark, f"{tmp_path}/files", f"{output_dir}/model", f"{tmp_path}/predictions"
    )
    actual = rescored_df.orderBy("file_path", "record_no").toPandas()
    assert list(actual.probability) == pytest.approx(list(scored.probability))
