"""Tests for CSV input and output. All files are synthetic, and some are intentionally malformed."""

import csv

import pytest
from gangway.plans.manifests import load_manifest_files
from gangway.schema import CSV_NAMES
from gangway.sources.store import Table
from tests.helpers import values

HEADER = ",".join(CSV_NAMES.values())


def read_csv_records(path):
    """Return the records of each CSV file, parsed independently with Python's csv module."""
    files = [path] if path.is_file() else sorted(path.rglob("*.csv"))
    return [
        list(csv.reader(file.read_text().splitlines(keepends=True))) for file in files
    ]


def test_manifest_load_is_idempotent_for_valid_and_quarantined_rows(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        assert load_manifest_files(spark, odd_dir, str(tmp_path)).count() == 5
        quarantined_rows = Table(spark, f"{tmp_path}/quarantine").read().collect()
        assert len(quarantined_rows) == 13
    reasons = {
        (row.file_name, row.line_no): (row.line_text, row.reason)
        for row in quarantined_rows
    }
    assert reasons["plain.csv", 6] == (HEADER, "bad_value")
    assert reasons["plain.csv", 14] == ("0008_01,Arda", "field_count")
    assert reasons["no_id.csv", 2] == ("7,Ash", "no_id")
    assert reasons["bad_header.csv", 2] == ("1,True", "bad_quote")
