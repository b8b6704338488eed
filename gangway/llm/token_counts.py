"""Exact BPE token counts using vectorized merges.

The distinct pieces (pre-tokens) of a batch are stored in one ragged array of symbols. Each
iteration merges the lowest-ranked pair of every piece at once. A piece with no mergeable pair is
removed from the array, and its remaining symbols are its tokens. Token ids are never returned to
Spark, and no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gangway.llm.pretokens import pretokenize
from gangway.llm.ragged import Ragged, offsets_from_lengths
from gangway.llm.tokenizer_files import TokenizerFile, byte_level_alphabet
from gangway.llm.workers import SLICE_SIZE, sliced_udf, sanitize_text

_NO_MERGE = np.iinfo(np.int32).max


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a consecutive run (as in ``aaaa``), starting with the first."""
    indices = np.arange(len(positions))
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, indices, 0))
    return positions[(indices - run_start) % 2 == 0]


@dataclass(frozen=True)
class MergeTable:
    """The merge rules of a byte-level BPE vocabulary, stored as arrays."""

    byte_symbols: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_symbols: np.ndarray
    added_pattern: str | None

    @classmethod
    def load(cls, path: str) -> "MergeTable":
        """Load a ``tokenizer.json`` file, rejecting tokenizers that would give incorrect counts."""
        file = TokenizerFile.load(path)
        if not file.is_plain_byte_bpe:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = file.definition["model"]["vocab"]
        raw_merges = file.definition["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(pairs)
        return cls(
            byte_symbols=np.array(
                [vocab[char] for char in byte_level_alphabet()], np.int32
            ),
            sorted_pairs=np.append(pairs[ranks], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged_symbols=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            added_pattern=file.added_pattern,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's merge rank, looking up only the batch's few distinct pairs."""
        encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.sorted_pairs, pairs)
        ranks = np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )
        return ranks[encoded.indices.to_numpy()]

    def surviving_symbols(self, pieces: Ragged) -> np.ndarray:
        """Return the symbol count of each piece after all merges. Pieces must be non-empty."""
        counts = pieces.lengths()
        active = np.arange(len(pieces))
        symbols = self.byte_symbols[pieces.values]
        # ranks[i] is the merge rank of symbols i and i + 1.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = offsets_from_lengths(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
            )

            symbols[merge_idx] = self.merged_symbols[ranks[merge_idx]]
            next_symbols = symbols.take(merge_idx + 2, mode="clip")
            symbols[merge_idx + 1] = symbols[merge_idx]
            ranks[merge_idx - 1] = self._ranks(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            ranks[merge_idx] = self._ranks(symbols[merge_idx], next_symbols)

            counts[active] -= np.diff(np.searchsorted(merge_idx, offsets))
            keep_mask[merge_idx + 1] = False
            active = active[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
        return counts

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = pretokenize(texts)
        distinct_pieces, inverse_indices = pretokens.pieces.distinct()
        piece_counts = self.surviving_symbols(Ragged.of_texts(distinct_pieces))[
            inverse_indices
        ]
        return Ragged(piece_counts, pretokens.text_offsets).sums()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self.added_pattern is None:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self.added_pattern)
        segment_counts = Ragged(
            self._count_ordinary(segments.flatten()), segments.offsets.to_numpy()
        )
        return segment_counts.sums() + segment_counts.lengths() - 1


def with_token_count(
    df: DataFrame, merges: MergeTable, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the tokenizers library's token count for the full text.

    BOS and EOS tokens are not added, and texts are not truncated. Each occurrence of an added
    token counts as one token, as in the library. Null or empty texts have a count of 0.
    """
    spark = df.sparkSession
    broadcast_merges = spark.sparkContext.broadcast(merges)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_merges.value.count(texts))

    # Use larger slices than the default, since each distinct piece is merged once per slice.
    count_udf = sliced_udf(spark, count_tokens, "bigint", 4 * SLICE_SIZE)
    return df.withColumn("n_tokens", count_udf(sanitize_text(text)))
