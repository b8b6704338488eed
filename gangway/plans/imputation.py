"""Impute missing values in a passenger dataset and evaluate imputation quality."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from gangway.functions.numeric import null_count
from gangway.operators.columns import (
    categorical_columns,
    nan_to_null,
    cast_to_float,
    require_columns,
    unpivot_columns,
)
from gangway.operators.fill_error import imputation_error_by_neighbour_count
from gangway.operators.groups import collect_distinct_ordered
from gangway.operators.impute import (
    fill_from_group,
    fill_from_neighbours,
    fill_with_median,
    fill_with_mode,
    fill_with_values,
)
from gangway.operators.neighbours import NeighbourSearch
from gangway.operators.statistics import column_means
from gangway.plans.passenger_columns import FAMILY_WIDTH, family_id
from gangway.runtime import run_concurrently
from gangway.schema import ATTRIBUTES, CATEGORIES, MEASURES, ROW_ID
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace

DEFAULT_KNN_SEARCH = NeighbourSearch(MEASURES, ROW_ID, k=5)

# Approximate search may return a donor up to twice as far away as the exact donor of the same rank.
APPROXIMATE_SLACK = 1.0

# To evaluate the error, each numeric column is masked in one of every MASK_ONE_IN rows.
# k = 0 is the column-mean baseline.
MASK_ONE_IN = 60
NEIGHBOUR_COUNTS = (0, 1, 3, 5, 10)


@dataclass(frozen=True)
class Imputation:
    """KNN imputation settings: the neighbour count and the numeric columns to compare and impute."""

    neighbours: int = DEFAULT_KNN_SEARCH.k
    columns: Sequence[str] = MEASURES

    def __post_init__(self) -> None:
        if self.neighbours < 1:
            raise ValueError("Filling needs at least one neighbour")
        if not self.columns or not set(self.columns) <= set(MEASURES):
            raise ValueError(
                f"Cannot impute {self.columns}; choose from {', '.join(MEASURES)}"
            )

    @property
    def search(self) -> NeighbourSearch:
        selected_columns = [column for column in MEASURES if column in self.columns]
        return NeighbourSearch(selected_columns, ROW_ID, self.neighbours)


def fill_planet_from_family(
    passengers: DataFrame, family_width: int = FAMILY_WIDTH
) -> DataFrame:
    """Add ``family_id`` and fill missing home planets with the family's first non-null value."""
    with_family_df = passengers.withColumn("family_id", family_id(family_width))
    return fill_from_group(with_family_df, "family_id", "home_planet", ROW_ID)


def _fill_categories(passengers: DataFrame, family_width: int) -> DataFrame:
    planet_imputed_df = fill_planet_from_family(passengers, family_width)
    # Only home_planet has changed, so the modes of the other columns are computed without the join.
    other_columns_df = passengers.drop("home_planet")
    mode_source_df = planet_imputed_df.select("home_planet").unionByName(
        other_columns_df, allowMissingColumns=True
    )
    return fill_with_mode(planet_imputed_df, CATEGORIES, mode_source_df)


def fill_gaps(
    passengers: DataFrame,
    family_width: int = FAMILY_WIDTH,
    search: NeighbourSearch = DEFAULT_KNN_SEARCH,
) -> DataFrame:
    """Impute missing attributes using only the given dataset, and add ``family_id``.

    The home planet is imputed from the family, and any remaining categorical nulls with the column
    mode. The numeric columns in ``search`` are imputed from the nearest neighbours, falling back to
    the column mean; other numeric columns keep their missing values. All ``MEASURES`` are then cast
    to 32-bit floats. Other columns, such as the label, pass through and do not affect the result.
    """
    require_columns(passengers, [ROW_ID, "passenger_id", *ATTRIBUTES])
    categories_imputed_df, apply_knn_fill, means = run_concurrently(
        passengers.sparkSession,
        [
            lambda: _fill_categories(passengers, family_width),
            lambda: search.prepare_fill(passengers),
            lambda: column_means(passengers, search.columns),
        ],
    )
    imputed_df = fill_with_values(apply_knn_fill(categories_imputed_df), means)
    return cast_to_float(nan_to_null(imputed_df, set(MEASURES) - set(means)), MEASURES)


def impute_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute all missing attributes in the training set and write the resulting table."""
    imputed_df = fill_gaps(read_table(spark, data_dir, "train_passengers"))
    table = Workspace.open(spark, output_dir).result("filled_passengers")
    return table.replace(
        imputed_df.select(ROW_ID, "passenger_id", "family_id", *ATTRIBUTES)
    )


def family_known_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each family's distinct non-null home planets in first-seen order, to expose conflicts."""
    train = read_table(spark, data_dir, "train_passengers").withColumn(
        "family_id", family_id()
    )
    return collect_distinct_ordered(train, "family_id", "home_planet", ROW_ID).select(
        "family_id",
        array_join("values", "|").alias("planets"),
        size("values").cast("long").alias("planet_count"),
        col("nulls").alias("missing_rows"),
    )


def impute_from_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing home planets from the family and flag the imputed rows."""
    train = read_table(spark, data_dir, "train_passengers")
    imputed_df = fill_planet_from_family(
        train.withColumn("had_gap", isnull("home_planet"))
    )
    was_filled = col("had_gap") & isnotnull("home_planet")
    return imputed_df.select(
        ROW_ID, "family_id", "home_planet", was_filled.alias("was_filled")
    )


def _list_nearest_donors(
    train: DataFrame, search: NeighbourSearch, *extra_columns: str
) -> DataFrame:
    donor_row_id = col("donor_key").alias("donor_row_id")
    return search.nearest_donors(train).select(
        ROW_ID,
        "column_name",
        "donor_rank",
        donor_row_id,
        "distance",
        "donor_value",
        *extra_columns,
    )


def nearest_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing numeric value, list the five nearest rows with a value in that column."""
    return _list_nearest_donors(
        read_table(spark, data_dir, "train_passengers"), DEFAULT_KNN_SEARCH
    )


def approx_nearest_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List five approximate nearest donors per missing numeric value, searching fewer index cells."""
    search = replace(DEFAULT_KNN_SEARCH, slack=APPROXIMATE_SLACK)
    return _list_nearest_donors(
        read_table(spark, data_dir, "train_passengers"), search, "filled_value"
    )


def _read_measures_with_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "train_passengers")
    return train.select(ROW_ID, *MEASURES, null_count(MEASURES).alias("filled_cells"))


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing numeric value with the mean of its five nearest donors in the full dataset."""
    return fill_from_neighbours(
        _read_measures_with_null_count(spark, data_dir), DEFAULT_KNN_SEARCH
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the exact column median, which needs no neighbour search."""
    return fill_with_median(_read_measures_with_null_count(spark, data_dir), MEASURES)


def impute_knn_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with KNN, blocking on home planet, destination and cryosleep status.

    A value with no donor in its block gets the global column mean and is counted as a fallback.
    """
    train = read_table(spark, data_dir, "train_passengers")
    search = replace(
        DEFAULT_KNN_SEARCH, block_by=("home_planet", "destination", "cryo_sleep")
    )
    fallback_count = null_count(MEASURES).alias("fallback_cells")
    block_imputed_df = train.transform(search.prepare_fill(train)).select(
        ROW_ID, *MEASURES, fallback_count
    )
    return fill_with_values(block_imputed_df, column_means(train, MEASURES))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every string and boolean attribute with its column mode."""
    train = read_table(spark, data_dir, "train_passengers")
    columns = categorical_columns(train, exclude=["passenger_id", "transported"])
    categorical_df = train.select(
        ROW_ID, *columns, null_count(columns).alias("filled_cells")
    )
    return fill_with_mode(categorical_df, columns)


def impute_test_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the test set using only the training set, so that no test row influences another."""
    train = read_table(spark, data_dir, "train_passengers")
    test = read_table(spark, data_dir, "test_passengers").select(ROW_ID, *ATTRIBUTES)
    return fill_from_neighbours(
        fill_with_mode(test, CATEGORIES, train), DEFAULT_KNN_SEARCH, train
    )


def _audit_cell(column: str) -> Column:
    """Return a struct of the stage that supplied a value and, for numeric columns, the value itself."""
    is_numeric = column in MEASURES
    primary_stage, fallback_stage = (
        ("neighbours", "column_mean") if is_numeric else ("family", "mode")
    )
    filled_by = (
        when(col(f"known_{column}"), "known")
        .when(col(f"found_{column}"), primary_stage)
        .otherwise(fallback_stage)
    )
    numeric_value = col(column) if is_numeric else lit(None).cast("double")
    return struct(filled_by.alias("filled_by"), numeric_value.alias("number"))


def _with_non_null_flags(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumns(
        {f"{prefix}_{column}": isnotnull(column) for column in ATTRIBUTES}
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per column and imputation stage, and compare imputed with observed numeric values."""
    train = _with_non_null_flags(
        read_table(spark, data_dir, "train_passengers"), "known"
    )
    planet_imputed_df, apply_knn_fill, means = run_concurrently(
        spark,
        [
            lambda: fill_planet_from_family(train),
            lambda: DEFAULT_KNN_SEARCH.prepare_fill(train),
            lambda: column_means(train, MEASURES),
        ],
    )
    imputed_df = fill_with_values(
        _with_non_null_flags(apply_knn_fill(planet_imputed_df), "found"), means
    )
    unpivoted_df = unpivot_columns(
        imputed_df, {column: _audit_cell(column) for column in ATTRIBUTES}
    )
    return unpivoted_df.groupBy("column_name", "value.filled_by").agg(
        count("*").alias("cells"),
        avg("value.number").alias("mean_value"),
        F.min("value.number").alias("min_value"),
        F.max("value.number").alias("max_value"),
    )


def imputation_error_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask observed numeric values, impute them and report the error for each neighbour count."""
    train = read_table(spark, data_dir, "train_passengers")
    return imputation_error_by_neighbour_count(
        train, DEFAULT_KNN_SEARCH, NEIGHBOUR_COUNTS, MASK_ONE_IN
    )
