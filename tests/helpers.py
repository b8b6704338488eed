"""Shared test helpers."""

import contextlib
import io

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from gangway.schema import SERVICES
from gangway.sources.files import HadoopDirectory


class Interrupted(Exception):
    """Raised to simulate an interrupted job."""


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as tuples (scalars for one column), sorted by the first column of ``df``."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    partition_ids = df.withColumn("partition", spark_partition_id()).toPandas()[
        "partition"
    ]
    return partition_ids.value_counts().max()


def assert_predictions_follow_spending(
    predictions_df: DataFrame, passengers_df: DataFrame
) -> None:
    """Assert one prediction per passenger, positive for most non-spenders and few spenders."""
    passengers_pdf = passengers_df.toPandas()
    merged_pdf = predictions_df.toPandas().merge(passengers_pdf, validate="one_to_one")
    assert len(merged_pdf) == len(passengers_pdf)
    assert merged_pdf.probability.between(0, 1).all()
    assert merged_pdf.transported.equals(merged_pdf.probability > 0.5)
    has_zero_spending = merged_pdf[list(SERVICES)].sum(axis=1) == 0
    assert merged_pdf.transported[has_zero_spending].mean() >= 0.7
    assert 0.1 <= merged_pdf.transported[~has_zero_spending].mean() <= 0.45


@contextlib.contextmanager
def stopping_before_publishing(monkeypatch, output: str, after: int = 0):
    """Allow ``after`` commits to ``output``, then fail the next write before its commit marker."""
    original_create = HadoopDirectory.create
    committed = []

    def create_or_raise(directory, name, content=b""):
        if directory.path.endswith(f"/{output}"):
            if len(committed) >= after:
                raise Interrupted(output)
            committed.append(name)
        original_create(directory, name, content)

    with monkeypatch.context() as patch:
        patch.setattr(HadoopDirectory, "create", create_or_raise)
        yield
