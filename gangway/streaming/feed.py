"""Tables maintained incrementally from a feed with updates, duplicates and late messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from gangway.functions.numeric import null_count
from gangway.operators.lookup import Lookup
from gangway.operators.merge import latest_record
from gangway.plans.corrections import MESSAGE_ORDER
from gangway.plans.passenger_columns import family_id
from gangway.plans.spending import family_figures
from gangway.schema import ATTRIBUTES, CATEGORIES, MEASURES, SERVICES
from gangway.sources.workspace import Workspace
from gangway.streaming.redeliveries import deduplicate_stream
from gangway.streaming.runner import run_foreach_batch, read_table_stream

_MICROS_PER_HOUR = 3_600_000_000

_FILLED_PLANETS_SCHEMA = (
    "message_id bigint, family_id string, home_planet string, was_filled boolean"
)


def read_deduplicated_feed(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Stream ``message_id`` and the given columns from the feed, deduplicated by ``message_id``."""
    feed_df = read_table_stream(spark, data_dir, "passenger_feed")
    return deduplicate_stream(feed_df.select("message_id", *columns), ["message_id"])


def stream_upsert_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message and the version count for each passenger."""
    workspace = Workspace.open(spark, output_dir)
    table = workspace.keyed_result("passenger_records", "passenger_id")
    record = latest_record(["message_id", "sent_at", *ATTRIBUTES], MESSAGE_ORDER)
    latest_df = (
        read_deduplicated_feed(
            spark, data_dir, ["passenger_id", "sent_at", *ATTRIBUTES]
        )
        .groupBy("passenger_id")
        .agg(record.alias("record"), count("*").alias("versions"))
        .select("passenger_id", "record.*", "versions")
    )
    run_foreach_batch(
        latest_df, table.upsert, workspace.progress_path("passenger_records")
    )
    return table.read(latest_df.schema)


def _aggregate_by_member_and_family(
    feed_df: DataFrame, member_col: str, *aggregates: Column
) -> DataFrame:
    """Compute stateful aggregates per member, plus a family rollup with a null ``member_col``.

    Each micro-batch then emits rows for the changed members and for their families. Both kinds of
    row have a fixed size, regardless of family size.
    """
    grouping_levels = explode(array(member_col, lit(None)))
    exploded_df = feed_df.withColumn("family_id", family_id()).withColumn(
        member_col, grouping_levels
    )
    return exploded_df.groupBy("family_id", member_col).agg(*aggregates)


def _count_outside_batch(count_col: str, member_col: str) -> Column:
    """Return an aggregate of the family's total count minus the counts of members in the batch."""
    return F.sum(when(isnull(member_col), col(count_col)).otherwise(-col(count_col)))


def stream_family_spending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain family sizes and spending as member records are added and updated.

    Families affected by a batch are fully re-aggregated to avoid floating-point drift. The
    streaming state shows which have members outside the batch, and only their buckets are read.
    """
    workspace = Workspace.open(spark, output_dir)
    members_table = workspace.keyed_result(
        "member_spending", "passenger_id", bucket_by="family_id"
    )
    families_table = workspace.keyed_result("family_spending", "family_id")

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        members_df = updated_df = changes_df.dropna(subset="passenger_id").select(
            "passenger_id", "family_id", "amounts.*"
        )
        if members_table.exists():
            outside_count = _count_outside_batch("deliveries", "passenger_id").alias(
                "elsewhere"
            )
            incomplete_df = (
                changes_df.groupBy("family_id")
                .agg(outside_count)
                .where("elsewhere > 0")
            )
            unchanged_df = members_table.rows_of(incomplete_df).join(
                updated_df, "passenger_id", "left_anti"
            )
            members_df = updated_df.unionByName(unchanged_df)
        members_table.upsert(updated_df, batch_id)
        families_table.upsert(family_figures(members_df), batch_id)

    feed_df = read_table_stream(spark, data_dir, "passenger_feed")
    latest_amounts = latest_record(SERVICES, MESSAGE_ORDER).alias("amounts")
    state_df = _aggregate_by_member_and_family(
        feed_df, "passenger_id", latest_amounts, count("*").alias("deliveries")
    )
    run_foreach_batch(state_df, write_batch, workspace.progress_path("family_spending"))
    return families_table.read(family_figures(feed_df).schema)


class _FamilyPlanetImputer:
    """Impute missing home planets, tracking the few affected messages by family for backfills.

    Each family's earliest ``report`` comes from the streaming state. Stored rows are read only
    when a batch contains a new earliest report for a family with nulls in previous batches.
    """

    def __init__(self, workspace: Workspace):
        self.messages = workspace.keyed_result(
            "filled_planets", "message_id", bucket_by="family_id"
        )
        self.gaps = workspace.keyed_result(
            "planet_gaps", "message_id", bucket_by="family_id"
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        is_message_row = isnotnull("message_id")
        has_new_earliest = F.min(when(is_message_row, col("report"))) == F.min("report")
        families_df = changes_df.groupBy("family_id").agg(
            F.min("report")["home_planet"].alias("family_planet"),
            F.max("gaps").alias("gaps"),
            (has_new_earliest & (_count_outside_batch("gaps", "message_id") > 0)).alias(
                "revises"
            ),
        )
        planet_lookup = Lookup(
            families_df.where((col("gaps") > 0) & isnotnull("family_planet")),
            ["family_id"],
            revisions=count_if("revises"),
        )
        messages_df = changes_df.where(is_message_row).select(
            "message_id", "family_id", "report.home_planet"
        )
        self.gaps.upsert(messages_df.where(isnull("home_planet")), batch_id)
        if planet_lookup.measured["revisions"]:
            backfill_df = self.gaps.rows_of(planet_lookup.table.where("revises"))
            messages_df = messages_df.unionByName(
                backfill_df.join(messages_df, "message_id", "left_anti")
            )
        joined_df = planet_lookup.join_where(
            messages_df, ["message_id"], isnull("home_planet")
        )
        imputed_df = joined_df.select(
            "message_id",
            "family_id",
            coalesce("home_planet", "family_planet").alias("home_planet"),
            (isnull("home_planet") & isnotnull("family_planet")).alias("was_filled"),
        )
        self.messages.upsert(imputed_df, batch_id)


def stream_impute_from_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute home planets from the family's earliest report; backfill if an earlier one arrives."""
    workspace = Workspace.open(spark, output_dir)
    imputer = _FamilyPlanetImputer(workspace)
    feed_df = read_table_stream(spark, data_dir, "passenger_feed")
    report = when(isnotnull("home_planet"), struct(*MESSAGE_ORDER, "home_planet"))
    state_df = _aggregate_by_member_and_family(
        feed_df.withColumn("report", report),
        "message_id",
        F.min("report").alias("report"),
        count_if(isnull("home_planet")).alias("gaps"),
    )
    run_foreach_batch(
        state_df, imputer.store, workspace.progress_path("filled_planets")
    )
    return imputer.messages.read(StructType.fromDDL(_FILLED_PLANETS_SCHEMA))


def stream_missing_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count late messages, incomplete messages and missing values per UTC hour of ``sent_at``."""
    workspace = Workspace.open(spark, output_dir)
    table = workspace.keyed_result("feed_quality", "hour_start")
    sent_micros = unix_micros("sent_at")
    hour_start = timestamp_micros(
        sent_micros - pmod(sent_micros, lit(_MICROS_PER_HOUR))
    )
    hourly_df = (
        read_deduplicated_feed(spark, data_dir, ["sent_at", "received_at", *ATTRIBUTES])
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(unix_micros("received_at") - sent_micros > _MICROS_PER_HOUR).alias(
                "late_messages"
            ),
            count_if(null_count(ATTRIBUTES) > 0).alias("incomplete_messages"),
            F.sum(null_count(MEASURES)).alias("missing_measures"),
            F.sum(null_count(CATEGORIES)).alias("missing_categories"),
        )
    )
    run_foreach_batch(hourly_df, table.upsert, workspace.progress_path("feed_quality"))
    return table.read(hourly_df.schema)
