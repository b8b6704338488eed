"""Stupid-backoff language-model scoring (Brants et al., 2007) using an aggregation and two joins.

The plan is relational, so no task ever loads the full model:

1. ``blocks``: encode documents as word hashes, with a bounded number of words per block.
2. ``ngrams``: explode each block into n-grams and pre-aggregate their counts within the block.
3. ``matches``: for each order and hash range, sum the counts and join them to ``ngrams``.
4. ``scores``: join the counts back to their block, apply backoff and sum per document.

Each row of these tables holds a compressed column chunk with one block's data for one hash range,
at about six bytes per n-gram (see ``count_tables``). An n-gram appears once per block regardless of
its frequency, so common phrases and duplicate documents do not cause skew. Steps 2 and 3 run for
one order at a time, so the largest shuffle is on disk for only one order at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from gangway.llm.characters import combine_hashes, word_hashes
from gangway.llm.count_tables import (
    CHUNK_SCHEMA,
    split_into_chunks,
    shards_per_level,
    total_counts,
)
from gangway.llm.packing import pack, unpack
from gangway.llm.ragged import Ragged, offsets_from_lengths, concat_ranges, run_lengths
from gangway.llm.workers import map_batches, slice_batches, sanitize_text
from gangway.runtime import materialize, materialize_with_metrics
from gangway.settings import IntSetting

# Approximate limit on the words per block and on the n-grams per count table partition.
BLOCK_WORDS = IntSetting("spark.gangway.llm.blockWords", 1_500_000)

_BLOCK_SCHEMA = (
    "block bigint, n_words bigint, doc_ids array<bigint>, lengths binary, vocabulary binary, "
    "words binary"
)
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, log10_score double"


def _encode_block(
    block_id: int, parts: list[tuple[pa.Array, Ragged]]
) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([ids for ids, _ in parts])
    hashes = np.concatenate([words.values for _, words in parts])
    # Indices follow first appearance, so frequent words get small indices, which compress well.
    encoded = pa.array(hashes).dictionary_encode()
    return pa.record_batch(
        {
            "block": [block_id],
            "n_words": [len(hashes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": [pack(np.concatenate([words.lengths() for _, words in parts]))],
            "vocabulary": [pack(encoded.dictionary.to_numpy())],
            "words": [pack(encoded.indices.to_numpy())],
        }
    )


def _decode_block_words(block: pa.RecordBatch | pa.Table) -> Ragged:
    lengths, vocabulary, word_indices = (
        unpack(block[name][0].as_py()) for name in ("lengths", "vocabulary", "words")
    )
    return Ragged(
        vocabulary.view(np.uint64)[word_indices], offsets_from_lengths(lengths)
    )


def _materialize_blocks(df: DataFrame) -> tuple[DataFrame, int]:
    """Group ``doc_id`` and ``text`` rows into blocks, materialized to keep block ids stable."""
    words_per_block = BLOCK_WORDS.value(df.sparkSession)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        parts = []
        size = 0
        for batch in slice_batches(batches, "text", words_per_block):
            words = word_hashes(batch["text"])
            parts.append((batch["doc_id"], words))
            size += len(words.values) + len(words)
            if size >= words_per_block:
                yield _encode_block(block_id, parts)
                block_id, parts, size = block_id + 1, [], 0
        if parts:
            yield _encode_block(block_id, parts)

    blocks_df, metrics = materialize_with_metrics(
        map_batches(df, split_into_blocks, _BLOCK_SCHEMA), words=F.sum("n_words")
    )
    return blocks_df, metrics["words"] or 0


def _hash_ngrams(words: Ragged, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash of each n-gram that lies within a single document."""
    hashes = words.values
    for _ in range(1, n):
        hashes = combine_hashes(np.roll(hashes, 1), words.values)
    ends = concat_ranges(
        words.offsets[:-1] + n - 1, np.maximum(words.lengths() - n + 1, 0)
    )
    return ends, hashes[ends]


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    discount: float
    corpus_words: int
    shards: int
    leaves_own_out: bool

    def explode(
        self, n: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct n-grams and their counts, sharded by hash range."""
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            keys, counts = np.unique(
                _hash_ngrams(_decode_block_words(block), n)[1], return_counts=True
            )
            yield from split_into_chunks(
                block["block"][0].as_py(), keys, counts, self.shards
            ).to_batches()

    def _counts(
        self, words: Ragged, matches: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1, yield the n-gram end positions and counts indexed by end position."""
        doc_indices = words.row_numbers().astype(np.int32)
        chunks = matches.sort_by("shard").to_pylist()
        for n in range(1, self.order + 1):
            ends, hashes = _hash_ngrams(words, n)
            if not len(ends):
                return
            # The joined counts are sorted by hash. A stable sort keeps documents contiguous.
            sort_indices = np.argsort(hashes, kind="stable")
            hashes = hashes[sort_indices]
            positions = ends[sort_indices]
            corpus_counts = np.concatenate(
                [unpack(c["counts"]) for c in chunks if c["n"] == n]
            )
            corpus_counts = np.repeat(corpus_counts, run_lengths(hashes))
            if self.leaves_own_out:
                in_doc_counts = run_lengths(hashes, doc_indices[positions])
                corpus_counts -= np.repeat(in_doc_counts, in_doc_counts)
            counts = np.zeros(len(words.values))
            counts[positions] = corpus_counts
            yield ends, counts

    def score(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        words = _decode_block_words(block)
        corpus_sizes = self.corpus_words - self.leaves_own_out * words.lengths()
        context_counts = np.repeat(corpus_sizes, words.lengths())
        scores = 1 / (context_counts + 1)
        backed_off = np.zeros(len(scores), bool)
        for ends, counts in self._counts(words, matches):
            scores[ends] *= self.discount
            np.divide(counts, context_counts, out=scores, where=counts > 0)
            backed_off[ends] = counts[ends] == 0
            context_counts = np.roll(counts, 1).clip(min=1)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": words.lengths(),
                "n_backed_off": Ragged(
                    backed_off.astype(np.int64), words.offsets
                ).sums(),
                "log10_score": Ragged(np.log10(scores), words.offsets).sums(),
            }
        )


def backoff_scores(
    documents_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each document's words using n-gram counts from ``corpus_df``.

    Without ``corpus_df``, scoring is leave-one-out: each row is scored against all *other* rows of
    ``documents_df``, since a model scores its own training text too favourably. Duplicate rows are
    counted and scored separately.

    Case and punctuation are ignored. A word's score is the count of the n-gram ending at that word
    divided by the count of its context. If the n-gram is unseen, the score is ``discount`` times
    that of the next lower order. An unseen word scores ``discount / (corpus words + 1)``. The first
    words of a document use whatever context is available. N-grams are identified by 64-bit hashes.

    The result contains the nullable integer ``doc_id``; ``n_words``; ``n_backed_off``, the number
    of words whose longest n-gram was unseen; ``log10_score``, summed over the words; and
    ``perplexity``. Text that is null or has no words gets a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "The order must be positive, and the discount above 0 and at most 1"
        )

    def build_blocks(df: DataFrame, id_expr: Column) -> tuple[DataFrame, int]:
        texts_df = df.select(
            id_expr.cast("bigint").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        return _materialize_blocks(texts_df)

    blocks_df, n_document_words = build_blocks(documents_df, col(doc_id_col))
    corpus_blocks_df, n_corpus_words = (
        (blocks_df, n_document_words)
        if corpus_df is None
        else build_blocks(corpus_df, lit(None))
    )
    n_total_words = (
        n_corpus_words if corpus_df is None else n_corpus_words + n_document_words
    )
    spark = documents_df.sparkSession
    shard_counts = shards_per_level(
        spark, math.ceil(n_total_words / BLOCK_WORDS.value(spark))
    )
    model = _BackoffModel(
        order,
        discount,
        n_corpus_words,
        shard_counts[0],
        leaves_own_out=corpus_df is None,
    )

    def explode_ngrams(df: DataFrame, n: int, is_query: bool) -> DataFrame:
        return map_batches(df, partial(model.explode, n), CHUNK_SCHEMA).withColumn(
            "asks", lit(is_query)
        )

    def materialize_matches(n: int) -> DataFrame:
        ngrams_df = explode_ngrams(blocks_df, n, is_query=True)
        if corpus_df is not None:
            ngrams_df = explode_ngrams(corpus_blocks_df, n, is_query=False).unionByName(
                ngrams_df.drop("counts"), allowMissingColumns=True
            )
        joined_df = total_counts(ngrams_df, shard_counts)
        materialized_df = materialize(joined_df)
        # Spark would otherwise keep these shuffle files until the next garbage collection.
        joined_df.rdd.cleanShuffleDependencies(blocking=True)
        return materialized_df.withColumn("n", lit(n))

    matches_df = reduce(
        DataFrame.unionByName, map(materialize_matches, range(1, order + 1))
    )
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(matches_df.groupBy("block"))
        .applyInArrow(lambda block, matches: model.score(block, matches), _SCORE_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )
