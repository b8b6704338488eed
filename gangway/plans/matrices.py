"""Build the feature table and the 44-feature model input matrix from a raw passenger dataset.

Each dataset is imputed and aggregated independently. Scoring reuses only the ``MatrixLayout`` from
training, so both matrices have the same columns regardless of which category levels a dataset
contains.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import batched, chain, compress
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, greatest, lit, struct

from gangway.functions.numeric import flag
from gangway.functions.text import parse_numeric_id
from gangway.learning import LABEL
from gangway.operators.columns import InvalidTableError
from gangway.operators.encode import observed_levels
from gangway.plans.features import (
    AGE_FEATURES,
    CABIN_FEATURES,
    SERVICE_FEATURES,
    with_features,
)
from gangway.plans.imputation import Imputation, fill_gaps
from gangway.plans.passenger_columns import FAMILY_WIDTH, cabin_part, deck, label
from gangway.runtime import run_concurrently, create_small_df
from gangway.schema import ATTRIBUTES, ROW_ID
from gangway.sources.files import HadoopDirectory
from gangway.sources.store import VersionedOutput, Table
from gangway.sources.tables import read_table, table_path
from gangway.sources.workspace import Workspace

# Only these deck and side levels are one-hot encoded for the models.
ONE_HOT_LEVELS = {"deck": ("E", "F"), "cabin_part": ("P", "S")}

_INDICATORS = {
    f"{column}_{level.lower()}": (column, level)
    for column, levels in ONE_HOT_LEVELS.items()
    for level in levels
}

MATRIX_FEATURES = {
    "passenger_num": "bigint",
    "family_num": "bigint",
    "age": "float",
    "passengers_per_cabin": "bigint",
    "passengers_per_group": "bigint",
    "avg_age_per_group": "double",
    "family_size": "bigint",
    "cryo_count": "bigint",
    "total_spending": "double",
    "mean_spending_home_planet": "double",
    "mean_spending_destination": "double",
    "total_spending_family": "double",
    "spend_per_family": "double",
    "is_high_spender": "int",
    **dict.fromkeys(SERVICE_FEATURES, "double"),
    **dict.fromkeys(AGE_FEATURES, "int"),
    "destination_count_by_home_planet": "bigint",
    **dict.fromkeys(_INDICATORS, "int"),
}

_LAYOUT_FILE = "layout.json"

# Few enough columns for whole-stage codegen to compile their aggregates into one loop. Column
# pruning keeps each scan from reading the rest.
_FEATURES_PER_SCAN = 8


@dataclass(frozen=True)
class MatrixLayout:
    """Feature matrix specification: feature names, order and types, the one-hot indicators seen
    in the training set, and the preprocessing settings.
    """

    features: Mapping[str, str]
    seen_indicators: Sequence[str]
    family_width: int
    imputation: Imputation = Imputation()

    @classmethod
    def of(
        cls,
        train: DataFrame,
        family_width: int = FAMILY_WIDTH,
        imputation: Imputation = Imputation(),
    ) -> "MatrixLayout":
        """Derive the layout from a raw training set. Imputation adds no levels, so it need not run first."""
        presence_exprs = (
            bool_or(col(column) == level) for column, level in _INDICATORS.values()
        )
        seen_flags = train.select(deck(), cabin_part()).agg(*presence_exprs).first()
        return cls(
            MATRIX_FEATURES,
            list(compress(_INDICATORS, seen_flags)),
            family_width,
            imputation,
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "MatrixLayout":
        neighbours = data["imputation"]["neighbours"]
        columns = data["imputation"]["columns"]
        return cls(**{**data, "imputation": Imputation(neighbours, tuple(columns))})

    def matrix(self, features_df: DataFrame, *carry: str) -> DataFrame:
        """Project a feature table to the row id, the layout's features and the ``carry`` columns."""
        encoded_df = features_df.withColumns(
            {
                "passenger_num": parse_numeric_id("passenger_id"),
                "family_num": parse_numeric_id("family_id"),
                **{
                    name: flag(
                        (col(column) == level) & lit(name in self.seen_indicators)
                    )
                    for name, (column, level) in _INDICATORS.items()
                },
            }
        )
        actual_types = dict(encoded_df.dtypes)
        if mismatched := [
            name
            for name, dtype in self.features.items()
            if actual_types.get(name) != dtype
        ]:
            raise InvalidTableError(
                f"Features absent or unlike in training: {', '.join(mismatched)}"
            )
        return encoded_df.select(ROW_ID, *self.features, *carry)

    def save(self, spark: SparkSession, path: str) -> None:
        with VersionedOutput(spark, path).writing() as version_dir:
            HadoopDirectory(spark, version_dir).write_json(_LAYOUT_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatrixLayout":
        return cls.from_dict(
            HadoopDirectory(spark, VersionedOutput(spark, path).latest()).read_json(
                _LAYOUT_FILE
            )
        )


def feature_table(
    passengers: DataFrame,
    imputed_table: Table,
    family_width: int = FAMILY_WIDTH,
    imputation: Imputation = Imputation(),
) -> DataFrame:
    """Impute a raw dataset and add all features, replacing any ``transported`` with a final ``label`` column.

    The imputed data is written to ``imputed_table``, or read from it if an earlier run completed it.
    """
    df = imputed_table.read_or_build(
        lambda: fill_gaps(passengers, family_width, imputation.search)
    )
    leading_columns = [ROW_ID, "passenger_id", "family_id", *ATTRIBUTES]
    df = df.select(*leading_columns, *df.drop(*leading_columns).columns)
    df = with_features(df, family_width=family_width)
    return (
        df.select("*", label()).drop("transported")
        if "transported" in df.columns
        else df
    )


def training_matrix(
    train: DataFrame, layout: MatrixLayout, workspace: Workspace
) -> DataFrame:
    """Return the row id, features and label for a raw training set."""
    imputed_table = workspace.stage("filled_train")
    features_df = feature_table(
        train, imputed_table, layout.family_width, layout.imputation
    )
    return layout.matrix(features_df, LABEL)


def scoring_matrix(
    test: DataFrame, layout: MatrixLayout, workspace: Workspace
) -> DataFrame:
    """Return the row id, training features and passenger id for a raw dataset to be scored."""
    imputed_table = workspace.stage("filled_test")
    features_df = feature_table(
        test, imputed_table, layout.family_width, layout.imputation
    )
    return layout.matrix(features_df, "passenger_id")


def staged_training_matrix(
    train: DataFrame, layout: MatrixLayout, workspace: Workspace
) -> DataFrame:
    """Return the ``training_matrix``, persisted as a stage that is reused on restart."""
    return workspace.stage("training_matrix").read_or_build(
        lambda: training_matrix(train, layout, workspace)
    )


def staged_scoring_matrix(
    test: DataFrame, layout: MatrixLayout, workspace: Workspace
) -> DataFrame:
    """Return the ``scoring_matrix``, persisted as a stage that is reused on restart."""
    return workspace.stage("scoring_matrix").read_or_build(
        lambda: scoring_matrix(test, layout, workspace)
    )


def open_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Workspace]:
    """Return the raw training set and a workspace whose stages are tied to that input."""
    train = read_table(spark, data_dir, "train_passengers")
    return train, Workspace.open(
        spark, output_dir, [table_path(data_dir, "train_passengers")]
    )


def _open_train_and_test(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame, Workspace]:
    table_names = ("train_passengers", "test_passengers")
    train, test = (read_table(spark, data_dir, name) for name in table_names)
    return (
        train,
        test,
        Workspace.open(
            spark, output_dir, [table_path(data_dir, name) for name in table_names]
        ),
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the labelled table of imputed values and features from the raw training set."""
    train, workspace = open_training_set(spark, data_dir, output_dir)
    return workspace.result("feature_table").replace(
        feature_table(train, workspace.stage("filled_train"))
    )


def build_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training matrix, its layout and the observed deck and side levels."""
    train, workspace = open_training_set(spark, data_dir, output_dir)
    layout = MatrixLayout.of(train)
    levels_df = observed_levels(train.select(deck(), cabin_part()), CABIN_FEATURES)
    matrix_df, _ = run_concurrently(
        spark,
        [
            lambda: workspace.result("training_matrix").replace(
                training_matrix(train, layout, workspace)
            ),
            lambda: workspace.result("observed_levels").replace(levels_df),
        ],
    )
    layout.save(spark, workspace.result_path("matrix_layout"))
    return matrix_df


def build_scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout_path: str | None = None,
) -> DataFrame:
    """Write the test set as a matrix with exactly the training features, in the same order.

    If ``layout_path`` points to the ``matrix_layout`` saved by ``build_training_matrix``, the
    training set is not required.
    """
    if layout_path:
        layout = MatrixLayout.load(spark, layout_path)
    else:
        layout = MatrixLayout.of(read_table(spark, data_dir, "train_passengers"))
    workspace = Workspace.open(
        spark, output_dir, [table_path(data_dir, "test_passengers")], layout
    )
    matrix_df = scoring_matrix(
        read_table(spark, data_dir, "test_passengers"), layout, workspace
    )
    return workspace.result("scoring_matrix").replace(matrix_df.drop("passenger_id"))


def _summarize_features(
    matrix_df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]
) -> dict[str, Row]:
    """Return each feature's min, mean, max and count of rows outside the given range."""

    def build_summary_expr(name: str) -> Column:
        value = col(name).cast("double")
        low, high = (lit(bound).cast("double") for bound in ranges[name])
        out_of_range_count = count_if(greatest(low - value, value - high) > 0.001)
        return struct(F.min(value), avg(value), F.max(value), out_of_range_count).alias(
            name
        )

    scans = (
        matrix_df.agg(*map(build_summary_expr, batch)).first
        for batch in batched(ranges, _FEATURES_PER_SCAN)
    )
    return dict(zip(ranges, chain(*run_concurrently(matrix_df.sparkSession, scans))))


def train_test_matrix_shift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each feature's range and mean between the training and scoring matrices.

    Counts and sums scale with dataset size, so some test values fall entirely outside the range
    the models saw in training.
    """
    train, test, workspace = _open_train_and_test(spark, data_dir, output_dir)
    layout = MatrixLayout.of(train)
    matrices = run_concurrently(
        spark,
        [
            lambda: staged_training_matrix(train, layout, workspace),
            lambda: staged_scoring_matrix(test, layout, workspace),
        ],
    )
    train_stats = _summarize_features(
        matrices[0], dict.fromkeys(layout.features, (None, None))
    )
    train_ranges = {
        name: (low, high) for name, (low, _, high, _) in train_stats.items()
    }
    test_stats = _summarize_features(matrices[1], train_ranges)
    return create_small_df(
        spark,
        [
            (name, *train_stats[name][:-1], *test_stats[name])
            for name in layout.features
        ],
        "feature string, train_min double, train_mean double, train_max double, "
        "test_min double, test_mean double, test_max double, test_outside bigint",
    )
