"""Labelled feature vectors, materialized once and partitioned for repeated model fitting."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from gangway.functions.numeric import known_number
from gangway.learning import KEY, LABEL
from gangway.operators.columns import (
    InvalidTableError,
    select_features_and_target,
    require_columns,
)
from gangway.runtime import Result, materialize, run_concurrently, choose_task_count
from gangway.settings import MLLIB_ROWS

# Trees only compare values, so a sentinel below all real values lets a split isolate missing ones.
# Unlike mean imputation, it does not depend on other rows.
MISSING_FEATURE = -1e30

FEATURE_VALUES = "feature_values"

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000

# Binned rows are so cheap to process that smaller tasks would not justify the startup overhead.
_MIN_BINNED_ROWS = 600_000
_MAX_BINNED_ROWS = 2_000_000

# Wide tables use otherwise idle cores for extra tasks, each with at least this many values.
_MIN_BINNED_VALUES = 8_000_000

# Tells MLlib that there are two classes, even when the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector column ``features``, in the given order; raise if a feature column is missing.

    The array column ``feature_values`` holds the same values for Arrow, which transfers one array
    much faster than many separate columns. Spark prunes whichever column is unused.
    """
    require_columns(df, features)
    raw_values = array(*(col(name).cast("double") for name in features))
    imputed_values = transform(
        raw_values, lambda x: coalesce(known_number(x), lit(MISSING_FEATURE))
    )
    return df.withColumns(
        {"features": array_to_vector(imputed_values), FEATURE_VALUES: raw_values}
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data with a key, label, features and optional passthrough columns.

    MLlib sampling depends on partitioning and row order. Both are derived from the key here, so the
    same rows and seed produce the same model regardless of the input's physical layout.

    A table too large for MLlib is binned directly from its source, so it should already be
    materialized. ``size`` is the row count before any ``where`` filter, and ``parts`` is the number
    of training sets fitted concurrently, including this one.
    """

    rows: DataFrame
    features: tuple[str, ...]
    partitions: int
    size: int
    parts: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        row_key: str,
        features: Sequence[str],
        carry: Sequence[str] = (),
    ) -> "TrainingSet":
        row_count = select_features_and_target(df, row_key, features, LABEL).count()
        if row_count == 0:
            raise InvalidTableError("There are no rows to train on")
        num_partitions = choose_task_count(
            df.sparkSession, row_count, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
        )
        vectors_df = with_feature_vector(df, features).select(
            col(row_key).alias(KEY),
            col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA),
            "features",
            FEATURE_VALUES,
            *carry,
        )
        training_set = cls(vectors_df, tuple(features), num_partitions, row_count)
        return training_set if training_set.is_large else training_set.stored()

    @property
    def is_large(self) -> bool:
        return self.size > MLLIB_ROWS.value(self.rows.sparkSession)

    @property
    def block_tasks(self) -> int:
        """The number of tasks in a pass over the binned rows.

        A fit runs no tasks while its splits are being chosen, so cores are oversubscribed.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        cores_per_fit = min(cores, math.ceil(1.5 * cores / self.parts))
        max_useful_tasks = self.size * len(self.features) // _MIN_BINNED_VALUES
        return max(self._fewest_block_tasks, min(cores_per_fit, max_useful_tasks))

    @property
    def _fewest_block_tasks(self) -> int:
        return choose_task_count(
            self.rows.sparkSession, self.size, _MIN_BINNED_ROWS, _MAX_BINNED_ROWS
        )

    def stored(self) -> "TrainingSet":
        """Return a materialized copy, repartitioned and sorted by key."""
        partitioned_df = self.rows.repartition(
            self.partitions, KEY
        ).sortWithinPartitions(KEY)
        return replace(self, rows=materialize(partitioned_df))

    def where(self, condition: Column) -> "TrainingSet":
        return replace(self, rows=self.rows.where(condition))

    def run_fits(self, fits: Iterable[Callable[[], Result]]) -> list[Result]:
        """Run enough fits concurrently to keep the cores busy between each fit's short stages.

        Every running fit caches its own binned copy of the data, so fits run sequentially when the
        table saturates the cluster by itself.
        """
        spark = self.rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        tasks_per_fit = self._fewest_block_tasks if self.is_large else self.partitions
        return run_concurrently(
            spark, fits, min(2 * cores, math.ceil(5 * cores / tasks_per_fit))
        )
