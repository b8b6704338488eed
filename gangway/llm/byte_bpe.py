"""Byte-level BPE encoding and decoding using a tiktoken rank file.

Texts are pre-tokenized with vectorized scans (see ``pretokens``), and merges run only for pieces
missing from the worker's cache. Every token keeps its byte range in both the text and the
vocabulary, so decoding is a single gather. Neither encoding nor decoding requires a shuffle.
"""

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gangway.llm.pretokens import PieceCache, pretokenize
from gangway.llm.ragged import Ragged, offsets_from_lengths
from gangway.llm.workers import sliced_udf, sanitize_text

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairCodec:
    """A BPE tokenizer in which a token's id is also its merge rank: lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._cache = ranks, PieceCache()

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    @cached_property
    def _spellings(self) -> Ragged:
        """Token bytes indexed by id, with a final fallback row for unknown ids."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return Ragged.of_buffers(
            [id_to_token.get(n, _UNKNOWN_TOKEN) for n in range(max(id_to_token) + 2)]
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        get_rank, size = self._ranks.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        # Parts form a linked list indexed by start offset. An end of -1 marks a merged-away part.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(piece[left : left + 2]), left, left + 2)
            for left in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle < 0 or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            for left, right in ((prev_starts[start], end), (start, ends[end])):
                if (
                    left >= 0
                    and right <= size
                    and (rank := get_rank(piece[left:right])) is not None
                ):
                    heapq.heappush(heap, (rank, left, right))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(ends[:size])
            if end > 0
        ]

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        pretokens = pretokenize(texts)
        return self._cache.encode(pretokens.pieces, self._merge).joined(
            pretokens.text_offsets
        )

    def byte_offsets(self, ids: Ragged) -> Ragged:
        """Return each token's start offset in the UTF-8 bytes of its text."""
        starts = offsets_from_lengths(self._spellings.lengths()[ids.values])
        relative_starts = starts[:-1] - np.repeat(
            starts[ids.offsets[:-1]], ids.lengths()
        )
        return Ragged(relative_starts.astype(np.int32), ids.offsets)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        return self._spellings.take(lookup_ids).joined(ids.offsets)


def with_token_ids(
    df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's ``encode_ordinary`` on the full text.

    ``offsets`` adds ``token_offsets``, the byte offset of each token in the text. ``decoded`` adds
    the same column as ``with_decoded_bytes`` without a second Python worker per task. Null or empty
    text yields no tokens, and special token strings are encoded as ordinary text.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    field_types = {"token_ids": "array<int>"}
    field_types |= {"token_offsets": "array<int>"} if offsets else {}
    field_types |= {"decoded": "binary"} if decoded else {}

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        fields = [ids.to_lists()]
        if offsets:
            fields.append(broadcast_codec.value.byte_offsets(ids).to_lists())
        if decoded:
            fields.append(
                broadcast_codec.value.decode(ids).to_binary().cast(pa.binary())
            )
        return pa.StructArray.from_arrays(fields, list(field_types))

    return_schema = ", ".join(map(" ".join, field_types.items()))
    encoded = sliced_udf(df.sparkSession, encode, return_schema)(
        sanitize_text(text_col)
    )
    return df.withColumns({name: encoded[name] for name in field_types})


def with_decoded_bytes(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the token bytes as ``decoded``; a slice of a text's ids may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A null or unknown id decodes to U+FFFD.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode(id_lists: pa.Array) -> pa.Array:
        decoded = broadcast_codec.value.decode(Ragged.of_lists(id_lists, null_value=-1))
        return decoded.to_binary().cast(pa.binary())

    return df.withColumn(
        "decoded", sliced_udf(df.sparkSession, decode, "binary")(col(ids_col))
    )
