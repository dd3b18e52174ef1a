"""Store a tokenised corpus as entropy-coded files whose blocks can be decoded in parallel.

The output folder contains:

- ``frequencies.u32``: the frequency table shared by all blocks, computed over the whole corpus;
- ``blocks/*.rans``: the documents in ascending ``doc_id`` order, in blocks of whole documents;
- ``checkpoints``: one Parquet row per block, with its file, byte range, first ``doc_id`` and
  global token offset (``start``). It is written last, and any block it does not list is ignored.

All numbers are little-endian. A block consists of ``_HEADER``, the document ids, the rANS lane
states, the document lengths, the rANS words, a null mask (one byte per document, 1 for a null id),
and a CRC-32 of the preceding bytes. The header stores the CRC-32 of the frequency table.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import rans
from ordermill.llm.batches import (
    lengths_to_offsets,
    split_batches,
    flatten_binary_array,
    build_binary_array,
    tree_sum_arrays,
)
from ordermill.llm.task_files import RangeReader, RollingWriter
from ordermill.llm.tokenising import TextEncoder, encoder_for
from ordermill.session import shuffle_partitions
from ordermill.sources.files import Location
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.workspace import materialise, staged

_MAGIC = b"rAN1"
# Magic bytes, frequency table checksum, and the document, lane and word counts.
_HEADER = struct.Struct("<4sIIIQ")

_BLOCK_SCHEMA = "task int, file string, offset long, length long, first_doc_id long, n_tokens long, start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_tokens: int = 2**20,
    file_bytes: int = 2**30,
) -> None:
    """Tokenise each document in full, append ``end_id``, and write the tokens to a new folder.

    Each block holds whole documents totalling about ``block_tokens`` tokens. A null or empty text
    encodes to just ``end_id``. Duplicate rows are kept, ties on ``doc_id`` are broken by a hash of
    the token ids, and nulls sort first. Extra columns are ignored, and empty input produces a
    folder with no blocks.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(TextEncoder(tokenizer_json).n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenise = partial(
        _tokenise, spark.sparkContext.broadcast(tokenizer_json), end_id, id_dtype
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenised = map_batches(texts, tokenise, "doc_id long, ids binary")
    # Token ids have few long repeats, so only a codec with entropy coding compresses them well.
    with staged(spark, tokenised, codec="zstd") as tokenised:
        count_tokens = partial(_count_token_ids, id_dtype, vocab_size)
        counts = tree_sum_arrays(
            tokenised.select("ids"), count_tokens, np.zeros(vocab_size, np.int64)
        )
        frequencies = (
            rans.FrequencyTable.from_counts(counts).frequencies.astype("<u4").tobytes()
        )
        (target / "frequencies.u32").create_bytes(frequencies)

        sort_keys = "doc_id", F.xxhash64("ids")
        sorted_docs = tokenised.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        writer_factory = partial(
            RollingWriter, str(target / "blocks"), ".rans", file_bytes
        )
        write_partition = partial(
            _write_blocks, id_dtype, frequencies, writer_factory, block_tokens
        )
        blocks = materialise(map_batches(sorted_docs, write_partition, _BLOCK_SCHEMA))
    _with_global_offsets(blocks).write.parquet(str(target / "checkpoints"))


def read_token_files(
    spark: SparkSession, folder: str, first: int = 0, last: int | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed uint32).

    Only documents overlapping the inclusive token offset range ``first`` to ``last`` are returned,
    and only their blocks are read. A block or frequency table checksum mismatch fails the job.
    """
    source = Location(spark, folder)
    overlaps_range = F.col("start") + F.col("n_tokens") > first
    if last is not None:
        overlaps_range &= F.col("start") <= last
    blocks = spark.read.parquet(str(source / "checkpoints")).where(overlaps_range)
    n_partitions = max(1, min(blocks.count(), shuffle_partitions(spark)))
    read_partition = partial(
        _read_blocks, str(source / "blocks"), (source / "frequencies.u32").read_bytes()
    )
    return map_batches(
        blocks.repartitionByRange(n_partitions, "start"),
        read_partition,
        _DOCUMENT_SCHEMA,
    ).where(overlaps_range)


def _tokenise(
    tokenizer_json: Broadcast, end_id: int, id_dtype: np.dtype, batches: RecordBatches
) -> RecordBatches:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = encoder_for(tokenizer_json.value)
    for chunk in split_batches(batches, "text"):
        ids, offsets = encoder.encode(chunk["text"])
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        ids = build_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


def _count_token_ids(
    id_dtype: np.dtype, vocab_size: int, batches: RecordBatches
) -> Iterator[np.ndarray]:
    for chunk in split_batches(batches, "ids"):
        yield np.bincount(
            flatten_binary_array(chunk["ids"])[0].view(id_dtype), minlength=vocab_size
        )


def _write_blocks(
    id_dtype: np.dtype,
    frequencies: bytes,
    writer_factory: partial,
    block_tokens: int,
    batches: RecordBatches,
) -> RecordBatches:
    codec, token_offset = _BlockCodec(frequencies), 0
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    with closing(writer_factory()) as writer:
        for chunk in split_batches(batches, "ids", block_tokens * id_dtype.itemsize):
            data, doc_offsets = flatten_binary_array(chunk["ids"])
            ids, lengths = (
                data.view(id_dtype),
                np.diff(doc_offsets) // id_dtype.itemsize,
            )
            file, offset, length = writer.append(
                codec.pack(chunk["doc_id"], lengths, ids)
            )
            location = {
                "task": partition_id,
                "file": [file],
                "offset": [offset],
                "length": [length],
            }
            metadata = {
                "first_doc_id": chunk["doc_id"][:1],
                "n_tokens": [len(ids)],
                "start": [token_offset],
            }
            yield pa.record_batch(location | metadata)
            token_offset += len(ids)


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Convert task-local token offsets to global ones. The window only covers one row per task."""
    task_totals = blocks.groupBy("task").agg(F.sum("n_tokens").alias("held"))
    task_offset = F.sum("held").over(Window.orderBy("task")) - F.col("held")
    with_offsets = blocks.join(
        F.broadcast(task_totals.select("task", task_offset.alias("earlier"))), "task"
    )
    return with_offsets.withColumn("start", F.col("start") + F.col("earlier")).drop(
        "task", "earlier"
    )


def _read_blocks(
    folder: str, frequencies: bytes, batches: RecordBatches
) -> RecordBatches:
    codec = _BlockCodec(frequencies)
    reader = RangeReader(folder)
    for block in (row for batch in batches for row in batch.to_pylist()):
        content = reader.read(block["file"], block["offset"], block["length"])
        doc_ids, lengths, ids = codec.unpack(content)
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_binary_array(ids.astype("<u4", copy=False), offsets),
            }
        )


class _BlockCodec:
    def __init__(self, frequencies: bytes):
        self._table = rans.FrequencyTable(np.frombuffer(frequencies, "<u4"))
        self._table_checksum = zlib.crc32(frequencies)

    def pack(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        states, words = rans.encode(ids, self._table)
        sizes = len(lengths), len(states), len(words)
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        arrays = doc_ids.fill_null(0).to_numpy(), states, lengths, words, is_null
        parts = (
            array.astype(dtype).tobytes()
            for array, (dtype, _) in zip(arrays, _layout(*sizes))
        )
        body = b"".join([_HEADER.pack(_MAGIC, self._table_checksum, *sizes), *parts])
        return body + zlib.crc32(body).to_bytes(4, "little")

    def unpack(self, block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        if (
            block[:4] != _MAGIC
            or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
        ):
            raise ValueError("a block of token ids fails its checksum")
        _, table_checksum, *sizes = _HEADER.unpack_from(block)
        if table_checksum != self._table_checksum:
            raise ValueError("the frequency table fails its checksum")
        arrays, offset = [], _HEADER.size
        for dtype, count in _layout(*sizes):
            arrays.append(np.frombuffer(block, dtype, count, offset))
            offset += arrays[-1].nbytes
        doc_ids, states, lengths, words, is_null = arrays
        ids = rans.decode(states, words, int(lengths.sum()), self._table)
        return pa.array(doc_ids, mask=is_null), lengths, ids


def _layout(n_docs: int, n_lanes: int, n_words: int) -> list[tuple[str, int]]:
    return [
        ("<i8", n_docs),
        ("<u8", n_lanes),
        ("<u4", n_docs),
        ("<u4", n_words),
        ("?", n_docs),
    ]
