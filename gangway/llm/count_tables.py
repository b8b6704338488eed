"""Hash-partitioned count tables and the join used to look up keys in them.

Each row stores a packed chunk: one block's distinct 64-bit keys within one shard (a hash range),
along with their counts. A table needs roughly as many shards as blocks. Splitting millions of
blocks into millions of chunks each would leave one key per row, so above ``BLOCK_CHUNKS`` the table
is aggregated in multiple levels, like a radix sort. Each group of blocks (``team``) sums its chunks
for a coarse shard, and the subtotal is passed to the next level as one block with finer shards.
Totals propagate back through the same levels. This keeps rows densely packed and each group about
the size of a block, regardless of corpus size.
"""

import math
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from gangway.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from gangway.llm.ragged import Ragged, offsets_from_lengths, run_lengths
from gangway.settings import IntSetting

# Approximate maximum number of chunks per block. Two levels support this value squared in blocks.
BLOCK_CHUNKS = IntSetting("spark.gangway.llm.blockChunks", 4096)

CHUNK_SCHEMA = "shard bigint, block bigint, hashes binary, counts binary"
_TOTALS_SCHEMA = "shard bigint, block bigint, counts binary"


def shards_per_level(spark: SparkSession, num_blocks: int) -> tuple[int, ...]:
    """Return the shard count per level. Each divides the next; the last covers ``num_blocks``."""
    max_chunks = max(2, BLOCK_CHUNKS.value(spark))
    num_levels = next(level for level in count(1) if max_chunks**level >= num_blocks)
    fanout = max(1, math.ceil(num_blocks ** (1 / num_levels)))
    return tuple(fanout**level for level in range(1, num_levels + 1))


def split_into_chunks(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Split a block's distinct keys (sorted ascending) and counts into ``CHUNK_SCHEMA`` rows."""
    shard_ids = (keys >> 32) * num_shards >> 32
    chunks = [
        {
            "shard": int(shard_ids[start]),
            "block": block_id,
            "hashes": pack_sorted(keys[start:end]),
            "counts": pack(counts[start:end]),
        }
        for start, end in pairwise(offsets_from_lengths(run_lengths(shard_ids)))
    ]
    return pa.Table.from_pylist(chunks)


class _Partition:
    """A group of chunks from one shard, with their distinct keys."""

    def __init__(self, chunks: pa.Table):
        keys = [unpack_sorted(packed) for packed in chunks["hashes"].to_pylist()]
        encoded = pa.array(np.concatenate(keys)).dictionary_encode()
        self._chunks = chunks
        self.keys = encoded.dictionary.to_numpy()
        self._places = Ragged(
            encoded.indices.to_numpy(), offsets_from_lengths(list(map(len, keys)))
        )

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self.keys), np.int64)
        for chunk_idx, packed in enumerate(self._chunks["counts"].to_pylist()):
            if packed is not None:
                sums[self._places.row(chunk_idx)] += unpack(packed)
        return sums

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Return the per-key totals for each chunk whose ``asks`` flag is set."""
        query_rows = np.flatnonzero(self._chunks["asks"].to_numpy())
        counts = pa.array(
            [pack(totals[self._places.row(row)]) for row in query_rows], pa.binary()
        )
        return (
            self._chunks.select(["shard", "block"])
            .take(query_rows)
            .append_column("counts", counts)
        )


def _lookup_totals(chunks: pa.Table) -> pa.Table:
    partition = _Partition(chunks)
    return partition.answers(partition.sums())


def _compute_subtotals(chunks: pa.Table, num_shards: int) -> pa.Table:
    partition = _Partition(chunks)
    group_id = chunks["team"][0].as_py()
    order = np.argsort(partition.keys)
    return split_into_chunks(
        group_id, partition.keys[order], partition.sums()[order], num_shards
    )


def _propagate_totals(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    partition = _Partition(chunks)
    packed_totals = answers.sort_by("part")["counts"].to_pylist()
    totals = np.empty(len(partition.keys), np.int64)
    totals[np.argsort(partition.keys)] = np.concatenate(
        list(map(unpack, packed_totals))
    )
    return partition.answers(totals)


def total_counts(chunks: DataFrame, shard_counts: Sequence[int]) -> DataFrame:
    """Return ``shard``, ``block`` and per-key total ``counts`` for each chunk with ``asks`` set.

    ``chunks`` must be sharded for the first level of ``shard_counts``. Chunks with null counts do
    not contribute to the totals.
    """
    num_shards, *next_levels = shard_counts
    if not next_levels:
        return chunks.groupBy("shard").applyInArrow(_lookup_totals, _TOTALS_SCHEMA)
    group_id = pmod(xxhash64("block"), lit(next_levels[-1] // num_shards))
    grouped = chunks.withColumn("team", group_id).groupBy("team", "shard")
    subtotals = grouped.applyInArrow(
        lambda table: _compute_subtotals(table, next_levels[0]), CHUNK_SCHEMA
    )
    totals = total_counts(
        subtotals.withColumn("asks", lit(True)), next_levels
    ).selectExpr(
        "block AS team",
        f"shard DIV {next_levels[0] // num_shards} AS shard",
        "shard AS part",
        "counts",
    )
    return grouped.cogroup(totals.groupBy("team", "shard")).applyInArrow(
        _propagate_totals, _TOTALS_SCHEMA
    )
