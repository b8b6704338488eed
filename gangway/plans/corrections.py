"""Jobs that apply corrections to stored passenger tables and their derived aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gangway.operators.columns import nan_to_null
from gangway.operators.lookup import Lookup, filter_by_keys
from gangway.operators.merge import (
    latest_non_null,
    get_latest_per_key,
    update_non_null,
    upsert_non_null,
)
from gangway.plans.passenger_columns import family_id
from gangway.plans.spending import family_figures
from gangway.runtime import materialize, run_concurrently
from gangway.schema import ATTRIBUTES, ROW_ID, SERVICES
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace
from gangway.streaming.runner import run_foreach_batch, read_table_stream

PATCH_ORDER = ("patched_at", "patch_id")
MESSAGE_ORDER = ("sent_at", "message_id")

# Patch files can be arbitrarily large, so each micro-batch is written in this many batches.
_BATCHES_PER_ARRIVAL = 2


def merge_patches(
    df: DataFrame, patches_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update each column with its latest non-null patch value, and add a ``patches`` count per row.

    ``patches_df`` should already be deduplicated.
    """
    latest_exprs = [latest_non_null(column, PATCH_ORDER) for column in columns]
    latest_df = (
        nan_to_null(patches_df)
        .groupBy(ROW_ID)
        .agg(*latest_exprs, count("*").alias("patches"))
    )
    return update_non_null(df, latest_df, ROW_ID, columns).fillna(0, ["patches"])


class PatchedTable:
    """A stored passenger table that applies patches idempotently, in any order or batching.

    Accepted patches are written to a ledger first. Each affected row is then rebuilt from its full
    patch history, so a late or duplicate patch cannot overwrite a newer value. Only the affected
    rows are rewritten.
    """

    def __init__(self, workspace: Workspace):
        self.passengers = workspace.keyed_result("patched_passengers", ROW_ID)
        self.ledger = workspace.keyed_result(
            "accepted_patches", "patch_id", bucket_by=ROW_ID
        )
        self.quarantine = workspace.keyed_result("unknown_patches", "patch_id")

    def start_from(self, passengers_df: DataFrame) -> None:
        """Initialize the table with the unpatched passengers, unless it is already initialized."""
        self.passengers.upsert(
            passengers_df.withColumn("patches", lit(0).cast("long")), batch=0
        )

    def apply(self, patches_df: DataFrame) -> None:
        patches_df = materialize(patches_df.dropDuplicates(["patch_id"]))
        affected_df = materialize(self.passengers.rows_of(patches_df))
        filter_by_row_id = filter_by_keys(affected_df, ROW_ID, ["patch_id"])
        run_concurrently(
            patches_df.sparkSession,
            [
                lambda: self.ledger.upsert(filter_by_row_id(patches_df)),
                lambda: self.quarantine.upsert(
                    filter_by_row_id(patches_df, how="left_anti")
                ),
            ],
        )
        history_df = self.ledger.rows_of(affected_df)
        self.passengers.upsert(
            merge_patches(affected_df.drop("patches"), history_df, ATTRIBUTES)
        )


def apply_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge patches into a stored copy of the training set, and quarantine unmatched patches."""
    table = PatchedTable(Workspace.open(spark, output_dir))
    table.start_from(read_table(spark, data_dir, "train_passengers"))
    table.apply(read_table(spark, data_dir, "passenger_patches"))
    return table.passengers.read()


def _versioned_amount(service: str) -> Column:
    """Return a struct of the patch ordering columns and the amount, so the max is the latest."""
    return struct(*PATCH_ORDER, col(service).alias("amount"))


class FamilySpendingTable:
    """Stored family spending aggregates, updated incrementally by each batch of patches.

    Passenger amounts are stored once, bucketed by family and versioned by the patch that set them.
    A batch reads only the buckets of the affected families and rewrites only their aggregates.
    Stale or duplicate patches have no effect. Batch IDs increase from 1. An already committed batch
    is skipped, and a partially written one is completed.
    """

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self.families = workspace.keyed_result("row_families", ROW_ID)
        self.members = workspace.keyed_result(
            "member_amounts", ROW_ID, bucket_by="family_id"
        )
        self.figures = workspace.keyed_result("family_figures", "family_id")

    def start_from(self, passengers_df: DataFrame) -> None:
        """Store the unpatched passengers and their aggregates, unless they are already stored."""
        version_types = {"patched_at": "timestamp", "patch_id": "bigint"}
        unpatched_df = passengers_df.select("*", family_id()).withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in version_types.items()
            }
        )
        amounts = [_versioned_amount(service).alias(service) for service in SERVICES]
        members_df = unpatched_df.select(ROW_ID, "passenger_id", "family_id", *amounts)
        run_concurrently(
            self._spark,
            [
                lambda: self.families.upsert(
                    unpatched_df.select(ROW_ID, "family_id"), batch=0
                ),
                lambda: self.members.upsert(members_df, batch=0),
                lambda: self.figures.upsert(family_figures(passengers_df), batch=0),
            ],
        )

    def refresh(self, patches_df: DataFrame, batch_id: int) -> None:
        if self.figures.has_batch(batch_id):
            return
        latest_exprs = (
            F.max(when(isnotnull(s), _versioned_amount(s))).alias(s) for s in SERVICES
        )
        patches_by_row = patches_df.dropna("all", subset=SERVICES).groupBy(ROW_ID)
        changes = Lookup(
            patches_by_row.agg(struct(*latest_exprs).alias("patch")), [ROW_ID]
        )
        if changes.is_empty:
            return
        members_df = self.members.rows_of(self.families.rows_of(changes.table))
        current_versions = {
            service: greatest(service, f"patch.{service}") for service in SERVICES
        }
        patched_df = materialize(
            changes.join(members_df, [ROW_ID]).withColumns(current_versions)
        )
        self.members.upsert(
            patched_df.where(isnotnull("patch")).drop("patch"), batch_id
        )
        amounts = {service: col(f"{service}.amount") for service in SERVICES}
        self.figures.upsert(family_figures(patched_df.withColumns(amounts)), batch_id)


def refresh_family_spending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store family spending aggregates, and update them incrementally from the patch files.

    A later run with the same ``output_dir`` reads only new patch files, and writes only the
    affected families.
    """
    workspace = Workspace.open(spark, output_dir)
    table = FamilySpendingTable(workspace)
    table.start_from(read_table(spark, data_dir, "train_passengers"))

    def process_micro_batch(patches_df: DataFrame, micro_batch_id: int) -> None:
        for part in range(_BATCHES_PER_ARRIVAL):
            batch_df = patches_df.where(
                pmod(xxhash64(ROW_ID), lit(_BATCHES_PER_ARRIVAL)) == part
            )
            table.refresh(batch_df, 1 + micro_batch_id * _BATCHES_PER_ARRIVAL + part)

    patch_stream = read_table_stream(spark, data_dir, "passenger_patches")
    amount_stream = patch_stream.select(ROW_ID, *PATCH_ORDER, *SERVICES)
    run_foreach_batch(
        amount_stream, process_micro_batch, workspace.progress_path("family_figures")
    )
    return table.figures.read()


def merge_feed_into_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each passenger's latest message into a stored copy of the test set.

    Missing values in a message do not overwrite stored values. The first run starts from the test
    set, and later runs start from the stored copy, which each run fully overwrites.
    """
    table = Workspace.open(spark, output_dir).result("current_passengers")
    if table.exists():
        current_df = table.read()
    else:
        test_df = read_table(spark, data_dir, "test_passengers")
        current_df = get_latest_per_key(test_df, ["passenger_id"], [ROW_ID])
    feed_df = read_table(spark, data_dir, "passenger_feed")
    updates_df = get_latest_per_key(feed_df, ["passenger_id"], MESSAGE_ORDER)
    return table.replace(
        upsert_non_null(current_df, updates_df, "passenger_id", ATTRIBUTES)
    )
