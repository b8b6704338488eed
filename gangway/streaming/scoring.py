"""Streaming enrichment and scoring, using statistics and models fitted on the training set.

Both jobs persist their fitted artifacts before the stream starts. A resumed stream reuses them
even if the training set has since changed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, isnotnull, lit, when

from gangway.functions.numeric import above_flag
from gangway.functions.voting import decode_label
from gangway.learning.classifier import Classifier
from gangway.learning.families import build_learner
from gangway.learning.training_set import TrainingSet
from gangway.operators.groups import Statistics, group_aggregate
from gangway.operators.lookup import Lookup
from gangway.operators.statistics import exact_medians
from gangway.plans.models import select_labelled_measures
from gangway.plans.passenger_columns import deck, total_spending
from gangway.plans.spending import TOTAL_SPENDING_COLUMN
from gangway.runtime import run_concurrently, create_small_df
from gangway.schema import MEASURES, ROW_ID, SERVICES
from gangway.sources.store import VersionedOutput
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace
from gangway.streaming.feed import read_deduplicated_feed
from gangway.streaming.runner import run_foreach_batch, run_stream

_LOCATION_COLUMNS = ("cabin", "home_planet", "destination")
_MEAN_GROUP_KEYS = ("home_planet", "destination", "deck")


def _select_keys_and_total(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return df.select(*passthrough_cols, *_LOCATION_COLUMNS, deck(), total_spending())


class TrainingStatistics:
    """Persisted training statistics: cabin sizes, mean spending by category and median spending."""

    def __init__(self, train: DataFrame, workspace: Workspace):
        totals_df = _select_keys_and_total(train)

        def load_or_build_lookup(key: str, statistics: Statistics) -> Lookup:
            table = workspace.result(f"training_statistics/{key}")
            stats_df = table.read_or_build(
                lambda: group_aggregate(totals_df, key, statistics)
            )
            return Lookup(stats_df, [key])

        def build_median_df() -> DataFrame:
            median = exact_medians(totals_df, [TOTAL_SPENDING_COLUMN])[
                TOTAL_SPENDING_COLUMN
            ]
            return create_small_df(workspace.spark, [(median,)], "median double")

        def load_or_build_median() -> float | None:
            return (
                workspace.result("training_statistics/median")
                .read_or_build(build_median_df)
                .first()[0]
            )

        aggs_by_key = {
            key: {f"mean_spending_{key}": avg(TOTAL_SPENDING_COLUMN)}
            for key in _MEAN_GROUP_KEYS
        }
        aggs_by_key["cabin"] = {"cabin_rows": count("*")}
        self.median, *self.lookups = run_concurrently(
            workspace.spark,
            [
                load_or_build_median,
                *(partial(load_or_build_lookup, *item) for item in aggs_by_key.items()),
            ],
        )

    def enrich(self, messages_df: DataFrame) -> DataFrame:
        """Join the statistics to each message. A cabin unseen in training has 0 passengers."""
        enriched_df = _select_keys_and_total(messages_df, "message_id")
        for lookup in self.lookups:
            enriched_df = lookup.join(enriched_df, ["message_id"])
        cabin_size = when(isnotnull("cabin"), coalesce("cabin_rows", lit(0)))
        return enriched_df.select(
            "message_id",
            TOTAL_SPENDING_COLUMN,
            cabin_size.alias("passengers_per_cabin"),
            *(f"mean_spending_{key}" for key in _MEAN_GROUP_KEYS),
            above_flag(TOTAL_SPENDING_COLUMN, self.median).alias("is_high_spender"),
        )


def stream_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming records with training set group statistics and append them to a table."""
    workspace = Workspace.open(spark, output_dir)
    statistics = TrainingStatistics(
        read_table(spark, data_dir, "train_passengers"), workspace
    )
    table = workspace.result("enriched_messages")
    feed_df = read_deduplicated_feed(spark, data_dir, [*_LOCATION_COLUMNS, *SERVICES])
    run_foreach_batch(
        feed_df,
        lambda batch_df, batch_id: table.append(statistics.enrich(batch_df), batch_id),
        workspace.progress_path("enriched_messages"),
    )
    if table.exists():
        return table.read()
    return statistics.enrich(create_small_df(spark, [], feed_df.schema))


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "random_forest",
) -> DataFrame:
    """Score incoming records on their numeric features, using a model saved before streaming."""
    workspace = Workspace.open(spark, output_dir)
    model_path = workspace.result_path("feed_model")
    if VersionedOutput(spark, model_path).exists():
        classifier = Classifier.load(spark, model_path)
    else:
        train_df = read_table(spark, data_dir, "train_passengers")
        training_set = TrainingSet.of(
            select_labelled_measures(train_df), ROW_ID, MEASURES
        )
        classifier = Classifier.fit([build_learner(model_name)], training_set)
        classifier.save(spark, model_path)
    messages_df = read_deduplicated_feed(spark, data_dir, ["passenger_id", *MEASURES])
    predictions_df = classifier.predict(messages_df).select(
        "message_id",
        "passenger_id",
        "probability",
        decode_label("prediction").alias("transported"),
    )
    output_path = workspace.result_path("feed_predictions")
    writer = predictions_df.writeStream.format("parquet").option("path", output_path)
    run_stream(spark, writer, workspace.progress_path("feed_predictions"))
    return spark.read.schema(predictions_df.schema).parquet(output_path)
