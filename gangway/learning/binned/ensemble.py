"""Fitted tree ensemble model, with prediction and persistence."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from gangway.learning.binned.kernels import (
    LeafFinder,
    Tree,
    to_feature_matrix,
    merge_blocks,
    probabilities,
)
from gangway.learning.curve import CurvePoint, best_point
from gangway.learning.training_set import FEATURE_VALUES
from gangway.runtime import create_small_df
from gangway.sources.files import HadoopDirectory

_METADATA_FILE = "ensemble.json"
_TREE_SCHEMA = (
    "number int, feature array<int>, cut array<double>, left array<int>, right array<int>, "
    "value array<double>"
)


@dataclass(frozen=True)
class TreeEnsemble:
    """A random forest or booster. With early stopping, ``curve`` holds its learning curve."""

    method: str
    trees: Sequence[Tree]
    shares: Sequence[float]
    curve: Sequence[CurvePoint]

    @property
    def best(self) -> CurvePoint:
        """The earliest curve point with the highest validation accuracy."""
        return best_point(self.curve)

    def with_probability(self, features_df: DataFrame, output: str) -> DataFrame:
        """Add the positive-class probability column to a DataFrame of feature vectors."""
        return with_probabilities(features_df, {output: self})

    def feature_shares(self) -> np.ndarray:
        return np.array(self.shares)

    def save(self, spark: SparkSession, path: str) -> None:
        records = (
            (i, *(array.tolist() for array in tree))
            for i, tree in enumerate(self.trees)
        )
        create_small_df(spark, records, _TREE_SCHEMA).write.parquet(f"{path}/trees")
        curve = list(map(asdict, self.curve))
        metadata = {"method": self.method, "shares": self.shares, "curve": curve}
        HadoopDirectory(spark, path).write_json(_METADATA_FILE, metadata)

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        return HadoopDirectory(spark, path).has(_METADATA_FILE)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        metadata = HadoopDirectory(spark, path).read_json(_METADATA_FILE)
        records = sorted(
            spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/trees").collect()
        )
        trees = [Tree(*map(np.array, arrays)) for _, *arrays in records]
        curve = [CurvePoint(**point) for point in metadata["curve"]]
        return cls(metadata["method"], trees, metadata["shares"], curve)


def with_probabilities(
    features_df: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Add a positive-class probability column per model, named by its key, in a single pass."""
    model_specs = {
        f"p{i}": (model.trees, model.method) for i, model in enumerate(models.values())
    }
    (num_features,) = {len(model.shares) for model in models.values()}

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in merge_blocks(
            {"values": to_feature_matrix(batch, num_features)} for batch in batches
        ):
            leaf_finder = LeafFinder(block["values"])
            probs = [probabilities(leaf_finder, *spec) for spec in model_specs.values()]
            yield pa.StructArray.from_arrays(probs, list(model_specs))

    schema = ", ".join(f"{field} double" for field in model_specs)
    scored_df = features_df.withColumn(
        "_chances", arrow_udf(predict, schema)(FEATURE_VALUES)
    )
    output_cols = {
        output: col("_chances")[field] for output, field in zip(models, model_specs)
    }
    return scored_df.withColumns(output_cols).drop("_chances")
