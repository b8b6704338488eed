"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Texts are scanned once and never shuffled. Identical fingerprints are deduplicated by a partial
aggregation before the search, so each is indexed once regardless of how many rows share it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lower,
    lpad,
    struct,
)

from gangway.llm.components import connected_components
from gangway.llm.gray_index import spanning_edges
from gangway.llm.ragged import Ragged, offsets_from_lengths, concat_ranges
from gangway.llm.row_keys import ROW_KEY, join_decisions, with_row_key
from gangway.llm.workers import sliced_udf, sanitize_text
from gangway.operators.lookup import Lookup
from gangway.runtime import materialize

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match if their Hamming distance is at most ``max_distance``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it
    is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    A text with fewer than ``shingle_words`` words forms a single shingle. A null text, or one
    with no words, has fingerprint zero.
    """

    shingle_words: int = 3
    max_distance: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word")

    def _shingle_hashes(self, texts: pa.Array) -> Ragged:
        word_lists = [
            text.lower().split() for text in texts.cast(pa.binary()).to_pylist()
        ]
        # Append one space to every word so that each shingle is a slice of this buffer.
        buffer = b"".join(b" ".join(words) + b" " for words in word_lists if words)
        word_starts = np.append(
            0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
        )
        n_words = np.fromiter(map(len, word_lists), np.int64, len(word_lists))
        widths = np.minimum(n_words, self.shingle_words)
        n_shingles = n_words - np.maximum(widths, 1) + 1
        first_words = concat_ranges(offsets_from_lengths(n_words)[:-1], n_shingles)
        starts = word_starts[first_words].tolist()
        ends = (word_starts[first_words + np.repeat(widths, n_shingles)] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [
            digest(buffer[start:end], _HASH_SEED) for start, end in zip(starts, ends)
        ]
        return Ragged(np.array(hashes, np.uint64), offsets_from_lengths(n_shingles))

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's fingerprint, reinterpreted as a signed 64-bit integer."""
        hashes = self._shingle_hashes(texts)
        threshold = (hashes.lengths() // 2).astype(np.uint64)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            bit_counts = Ragged(hashes.values >> bit & 1, hashes.offsets).sums()
            fingerprints |= (bit_counts > threshold).astype(np.uint64) << bit
        return pa.array(fingerprints.view(np.int64))


def _with_group_leader(keyed_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's key, ``fingerprint`` and group ``leader`` key (null for singletons)."""
    fingerprint_udf = sliced_udf(keyed_df.sparkSession, simhash.fingerprints, "bigint")
    hashed_df = materialize(
        keyed_df.select(
            *ROW_KEY, fingerprint_udf(sanitize_text("text")).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)).alias("first"),
            count("*").alias("copies"),
        )
    )
    roots_df = connected_components(spanning_edges(distinct_df, simhash.max_distance))
    components_df = materialize(
        distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("n")
    )
    leader_lookup = Lookup(
        groups_df.where(col("n") > 1).select("root", "leader"), ["root"]
    )
    leaders_df = leader_lookup.join(components_df, ["fingerprint"], "inner").select(
        "fingerprint", "leader"
    )
    return Lookup(leaders_df, ["fingerprint"]).join(hashed_df, ROW_KEY)


def near_duplicate_components(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Rows
    with null ids are matched like any other, but ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved, and sharing an id does not connect two rows.
    """
    return _with_group_leader(with_row_key(documents, doc_id, text), simhash).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    keyed_df = with_row_key(documents, doc_id, text)
    is_leader = (
        struct(*ROW_KEY).eqNullSafe(col("leader").dropFields("unnamed")).alias("leads")
    )
    members_df = _with_group_leader(keyed_df, simhash).where(isnotnull("leader"))
    key_counts_df = members_df.groupBy(*ROW_KEY, is_leader).count()
    duplicate_keys = Lookup(
        key_counts_df.where(~col("leads") | (col("count") > 1)).drop("count"),
        ROW_KEY,
        repeated_leaders=count_if("leads"),
    )
    deduplicated_df = join_decisions(keyed_df, duplicate_keys, "left_anti")
    if duplicate_keys.measured["repeated_leaders"]:
        repeated_leaders_df = join_decisions(
            keyed_df, Lookup(duplicate_keys.table.where("leads"), ROW_KEY), "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_leaders_df.dropDuplicates(ROW_KEY)
        )
    return deduplicated_df.select("row.*")
