import os
from pathlib import Path

import pytest

from gangway.runtime import create_small_df


@pytest.fixture(scope="session")
def documents_of(spark):
    """Return a factory that builds a DataFrame from texts (IDs from 0) or (ID, text) pairs."""

    def make_documents_df(rows, partitions=3):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return create_small_df(spark, pairs, "doc_id bigint, text string").repartition(
            partitions
        )

    return make_documents_df


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
