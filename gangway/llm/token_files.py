"""Read and write token ids as Arrow stream files of fixed-length training sequences.

The output directory contains two files for each range of document ids:

- ``shard-N.sequences.arrows``: the concatenated token ids, packed into rows with two fixed-size
  list columns. ``input_ids`` is 16-bit if the vocabulary fits, otherwise 32-bit.
  ``attention_mask`` is false only for the padding in the shard's last row.
- ``shard-N.documents.arrows``: each document's ``doc_id`` and ``n_tokens``, in the same order.

``manifest``, a Parquet table with one row per shard, is written last and marks the output complete.
Every batch in a shard except the last has the same size, so the offset of any sequence can be
computed directly, and reads from a memory-mapped file are zero-copy.
"""

import codecs
import json
import uuid
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from gangway.llm.pretokens import PieceCache, pretokenize
from gangway.llm.ragged import Ragged, offsets_from_lengths
from gangway.llm.tokenizer_files import TokenizerFile, byte_level_alphabet
from gangway.llm.workers import SLICE_SIZE, map_batches, slice_batches, sanitize_text
from gangway.runtime import create_small_df
from gangway.sources.files import HadoopDirectory

_TOKENS_PER_BATCH = 1 << 18
_DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
_MANIFEST_SCHEMA = "shard int, n_documents bigint, n_tokens bigint, n_sequences bigint"


class TokenizersEncoder:
    """Encodes full texts with the tokenizers library, without adding special tokens.

    Plain byte-level BPE encodes each piece independently, so results are cached and the model is
    called only once per distinct piece. This produces the same ids several times faster.
    """

    def __init__(self, path: str):
        file = TokenizerFile.load(path)
        config = file.definition | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._cache = PieceCache() if file.is_plain_byte_bpe else None
        self._added_pattern = file.added_pattern
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def _encode_whole(self, text: pa.Scalar) -> bytes:
        ids = self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
        return array("i", ids).tobytes()

    def _encode_by_piece(self, texts: pa.Array) -> Ragged:
        tokenize = self._tokenizer.model.tokenize
        alphabet = byte_level_alphabet()

        def encode_piece(piece: bytes) -> list[int]:
            return [
                token.id
                for token in tokenize(codecs.charmap_decode(piece, None, alphabet)[0])
            ]

        pretokens = pretokenize(texts)
        return self._cache.encode(pretokens.pieces, encode_piece).joined(
            pretokens.text_offsets
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._cache is None:
            return Ragged.of_buffers(list(map(self._encode_whole, texts)), np.int32)
        ids = self._encode_by_piece(texts)
        if self._added_pattern is None:
            return ids
        # Added tokens can span multiple pieces, so re-encode any text containing one in full.
        buffers = [ids.row(i).tobytes() for i in range(len(ids))]
        for i in np.flatnonzero(pc.match_substring_regex(texts, self._added_pattern)):
            buffers[i] = self._encode_whole(texts[i])
        return Ragged.of_buffers(buffers, np.int32)


@dataclass(frozen=True)
class SequenceLayout:
    """Packing settings. ``end_id`` terminates each document and pads a shard's last sequence."""

    end_id: int
    sequence_length: int = 2048

    def __post_init__(self) -> None:
        if self.end_id < 0 or self.sequence_length < 1:
            raise ValueError("The end id may not be negative, nor a sequence empty")


def shard_path(directory: str, shard: int, file_type: str = "sequences") -> str:
    return f"{directory}/shard-{shard:06d}.{file_type}.arrows"


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    return (
        pa.memory_map(fs_path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(fs_path)
    )


@contextmanager
def _atomic_stream_writer(
    path: str, schema: pa.Schema
) -> Iterator[pa.RecordBatchStreamWriter]:
    """Write to a hidden temp file, then rename it, so a lost executor leaves no partial shard."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with (
        filesystem.open_output_stream(temp_path) as sink,
        pa.ipc.new_stream(sink, schema) as writer,
    ):
        yield writer
    filesystem.move(temp_path, fs_path)


def _build_sequence_batch(ids: np.ndarray, layout: SequenceLayout) -> pa.RecordBatch:
    padding = (0, -len(ids) % layout.sequence_length)
    columns = {
        "input_ids": np.pad(ids, padding, constant_values=layout.end_id),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
    }
    arrays = (
        pa.FixedSizeListArray.from_arrays(v, layout.sequence_length)
        for v in columns.values()
    )
    return pa.record_batch(list(arrays), list(columns))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    directory: str,
    encoder: TokenizersEncoder,
    layout: SequenceLayout,
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition to its two shard files and yield the shard's manifest row."""
    slices = slice_batches(batches, "text", 2 * SLICE_SIZE)
    if (first_slice := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    n_documents = 0
    n_tokens = 0
    batch_tokens = (
        max(1, _TOKENS_PER_BATCH // layout.sequence_length) * layout.sequence_length
    )
    buffer = np.empty(
        0, np.uint16 if max(encoder.largest_id, layout.end_id) < 2**16 else "u4"
    )
    with (
        _atomic_stream_writer(
            shard_path(directory, shard), _build_sequence_batch(buffer, layout).schema
        ) as sequence_writer,
        _atomic_stream_writer(
            shard_path(directory, shard, "documents"), _DOCUMENTS_SCHEMA
        ) as document_writer,
    ):
        for batch in chain([first_slice], slices):
            ids = encoder.encode(batch["text"])
            ids_with_eos = np.insert(
                ids.values.astype(buffer.dtype), ids.offsets[1:], layout.end_id
            )
            document_writer.write(
                pa.record_batch([batch["doc_id"], ids.lengths() + 1], _DOCUMENTS_SCHEMA)
            )
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(
                ids_with_eos
            )
            buffer = np.concatenate([buffer, ids_with_eos])
            while len(buffer) >= batch_tokens:
                sequence_writer.write(
                    _build_sequence_batch(buffer[:batch_tokens], layout)
                )
                buffer = buffer[batch_tokens:]
        if len(buffer):
            sequence_writer.write(_build_sequence_batch(buffer, layout))
    yield pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
            "n_sequences": [-(-n_tokens // layout.sequence_length)],
        }
    )


def write_token_files(
    documents: DataFrame,
    directory: str,
    encoder: TokenizersEncoder,
    layout: SequenceLayout,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and write all documents in ascending integer id order, and return the manifest.

    ``directory`` must be new or empty, and on a file system that Arrow can access from every
    executor. A null or empty text produces only the end id, and a long text spans as many sequences
    as needed. Null ids sort first. Rows with the same id are ordered by text hash, so a heavily
    skewed id is spread across several shards. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if HadoopDirectory(spark, directory).names():
        raise FileExistsError(f"{directory} is not empty")
    uri = HadoopDirectory(spark, directory).uri
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    sorted_df = (
        documents.select(
            col(doc_id).cast("bigint").alias("doc_id"), col(text).alias("text")
        )
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .withColumn("text", sanitize_text("text"))
    )
    shard_stats_df = map_batches(
        sorted_df,
        lambda batches: _write_shard(batches, uri, broadcast_encoder.value, layout),
        _MANIFEST_SCHEMA,
    )
    shards = sorted(shard_stats_df.collect())
    token_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    sequence_offsets = accumulate((shard.n_sequences for shard in shards), initial=0)
    records = [
        (*shard, *offsets)
        for shard, *offsets in zip(shards, token_offsets, sequence_offsets)
    ]
    manifest_df = create_small_df(
        spark, records, f"{_MANIFEST_SCHEMA}, first_token bigint, first_sequence bigint"
    )
    manifest_df.write.parquet(f"{directory}/manifest")
    return manifest_df


class SequenceFile:
    """Random-access reader for one shard's sequences. Usable from a data loader without Spark."""

    def __init__(self, path: str):
        self._file = _open(path)
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self.sequence_length = self.schema.field("input_ids").type.list_size
        self._header_bytes = self._file.tell()
        self._batch_rows = len(self._next_batch())
        self._batch_bytes = self._file.tell() - self._header_bytes

    def __enter__(self) -> "SequenceFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self.schema)

    def _batch(self, index: int) -> pa.RecordBatch:
        self._file.seek(self._header_bytes + index * self._batch_bytes)
        return self._next_batch()

    def sequence(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and attention mask of sequence ``index`` as views into the file."""
        batch_index, row = divmod(index, self._batch_rows)
        batch = self._batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids from shard offset ``start``, crossing sequence boundaries."""
        batch_tokens = self._batch_rows * self.sequence_length
        batch_indices = range(
            start // batch_tokens, (start + count - 1) // batch_tokens + 1
        )
        ids = np.concatenate(
            [self._batch(index)["input_ids"].values for index in batch_indices]
        )
        return ids[start % batch_tokens :][:count]


def _read_shard(
    directory: str, shard: int, first_token: int
) -> Iterator[pa.RecordBatch]:
    with (
        SequenceFile(shard_path(directory, shard)) as sequence_file,
        _open(shard_path(directory, shard, "documents")) as documents_file,
    ):
        position = 0
        for batch in pa.ipc.open_stream(documents_file):
            offsets = offsets_from_lengths(batch["n_tokens"].to_numpy())
            ids = sequence_file.tokens(position, int(offsets[-1])).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": first_token + position + offsets[:-1],
                    "token_ids": Ragged(ids, offsets).to_lists(),
                }
            )
            position += len(ids)


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` and ``token_ids``, including the end id.

    ``start`` is the document's global token offset, excluding padding.
    """
    uri = HadoopDirectory(spark, directory).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, **shard)

    shards_df = spark.read.parquet(f"{directory}/manifest").select(
        "shard", "first_token"
    )
    partitioned_df = shards_df.repartitionByRange(max(1, shards_df.count()), "shard")
    return map_batches(
        partitioned_df, read_shards, "doc_id bigint, start bigint, token_ids array<int>"
    )
