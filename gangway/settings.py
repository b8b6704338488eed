"""Size limits that a deployment can override through the Spark session configuration.

They control how work is distributed across tasks and never affect an exact operator's results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table that is broadcast.
BROADCAST_BYTES = IntSetting("spark.gangway.broadcastBytes", 16 * 1024 * 1024)

# Keys with more rows than this are hot (skewed), and their rows are spread across tasks.
HOT_KEY_ROWS = IntSetting("spark.gangway.hotKeyRows", 50_000)

# Maximum donor rows, and approximate maximum incomplete (probe) rows, per cell of the
# nearest-neighbour search. Only large tables reach these limits.
CELL_DONORS = IntSetting("spark.gangway.neighbours.cellDonors", 1_048_576)
CELL_PROBES = IntSetting("spark.gangway.neighbours.cellProbes", 262_144)

# Maximum total rows per core across job variants that run concurrently.
ROWS_PER_CORE = IntSetting("spark.gangway.rowsPerCore", 100_000)

# Maximum rows to train on with MLlib. Larger tables are binned, and their fits share data passes.
MLLIB_ROWS = IntSetting("spark.gangway.mllibRows", 200_000)

# Hash bucket count of a keyed table, fixed at creation. 0 means one per shuffle partition.
TABLE_BUCKETS = IntSetting("spark.gangway.tableBuckets", 0)

# Maximum input size of a streaming micro-batch.
MICRO_BATCH_BYTES = IntSetting("spark.gangway.microBatchBytes", 4 * 1024**3)

# Streaming trigger interval. 0 means process the available files and stop.
TRIGGER_SECONDS = IntSetting("spark.gangway.triggerSeconds", 0)
