"""Read and write a corpus as range-coded token ids.

The output directory contains ``shards``, with data files in document order, and ``index``, a
Parquet table with each block's location and global token offset. The index is written last and
references only files from successful tasks, so orphaned files from lost executors are never read.

A file is a sequence of blocks. Each block holds whole documents and can be decoded independently:

    checksum   CRC-32 of the rest of the block
    header     magic, document count, null document id count, directory size, CRC-32 of the ids
    directory  deflate-compressed document id deltas, then document lengths, as 64-bit integers
    ids        see ``range_coder``
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from riskmill.llm.batches import (
    rows_to_batches,
    from_bytes,
    from_lists,
    list_view,
    map_batches,
    lengths_to_offsets,
    to_record_batch,
    iter_text_chunks,
    to_utf8_text,
)
from riskmill.llm.pieces import read_tokenizer
from riskmill.llm.range_coder import compress, decompress
from riskmill.llm.storage import new_file, open_file
from riskmill.llm.token_ids import ID_TYPE, library_encoder, append_end_id
from riskmill.operators.ordering import running_totals
from riskmill.runtime import glob_paths, qualify_path, stage

IDS_PER_BLOCK = 1 << 21
BLOCKS_PER_TASK = 8

_MAGIC = b"IDS1"
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<4sIIII")

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "n_ids": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = IDS_PER_BLOCK,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` in ascending ``key`` order and return the index.

    A null or empty text is stored as just ``end_id``. Documents are never truncated or split: a
    block closes once it has at least ``block_ids`` tokens. Null keys sort first, and rows with
    duplicate keys are all stored, ordered by the XXH64 of their text. Other columns are ignored,
    and empty input produces an empty index. Raises ``FileExistsError`` if ``folder`` has an index.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    # The hash tie-breaker lets rows with the same key span multiple shards.
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(col(key).cast("long").alias("doc_id"), col(text).alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", to_utf8_text("text"))
    )
    write = partial(
        _write_shard, folder, read_tokenizer(tokenizer_path), end_id, block_ids
    )
    blocks = stage(map_batches(sorted_docs, write, _BLOCK_SCHEMA))
    with_totals = running_totals(blocks, [], ["shard", "offset"], ids=col("n_ids"))
    index = with_totals.selectExpr(*_BLOCK_SCHEMA.names, "ids_so_far - n_ids AS start")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. A checksum mismatch in any block fails the job.
    """
    folder = qualify_path(spark, folder)
    index = spark.read.parquet(f"{folder}/index").select(
        "file", "offset", "n_bytes", "start"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // BLOCKS_PER_TASK
    )
    return map_batches(
        index.repartition(n_partitions), partial(_read_blocks, folder), _DOCUMENT_SCHEMA
    )


def pack_block(doc_ids: pa.Int64Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialise a block. Documents with a null id must come first."""
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    directory = zlib.compress(
        np.concatenate([deltas, np.diff(offsets)]).astype("<i8").tobytes()
    )
    header = _HEADER.pack(
        _MAGIC, len(doc_ids), doc_ids.null_count, len(directory), zlib.crc32(ids)
    )
    body = header + directory + compress(ids)
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Int64Array, np.ndarray, np.ndarray]:
    """Verify and decode a block from ``pack_block`` into document ids, token ids and offsets."""
    checksum = block[: _CHECKSUM.size]
    body = block[_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, n_docs, n_null_doc_ids, directory_bytes, ids_checksum = _HEADER.unpack_from(body)
    ids_start = _HEADER.size + directory_bytes
    directory = np.frombuffer(zlib.decompress(body[_HEADER.size : ids_start]), "<i8")
    ids = decompress(body[ids_start:])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    doc_ids = pa.array(
        np.cumsum(directory[:n_docs]), mask=np.arange(n_docs) < n_null_doc_ids
    )
    return doc_ids, ids, lengths_to_offsets(directory[n_docs:])


def _write_shard(
    folder: str,
    tokenizer_json: str,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = iter_text_chunks(batches, "text")
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encode = library_encoder(tokenizer_json)
    encoded = (
        chunk.set_column(
            1, "ids", from_lists(*append_end_id(encode(chunk["text"]), end_id))
        )
        for chunk in chain([first_chunk], chunks)
    )
    shard = TaskContext.get().partitionId()
    filename = f"shard-{shard:07d}-{uuid.uuid4().hex}.ids"
    entries, offset = [], 0
    with new_file(f"{folder}/shards/{filename}") as file:
        for documents in _iter_blocks(encoded, block_ids):
            doc_ids, (ids, offsets) = documents["doc_id"], list_view(documents["ids"])
            size = file.write(pack_block(doc_ids, ids, offsets))
            doc_id_range = doc_ids[0].as_py(), doc_ids[-1].as_py()
            entries.append((shard, filename, offset, size, len(ids), *doc_id_range))
            offset += size
    yield from rows_to_batches(entries, _BLOCK_SCHEMA)


def _iter_blocks(
    chunks: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for chunk in chunks:
        buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
        while (offsets := list_view(buffer["ids"])[1])[-1] >= block_ids:
            split_index = int(np.searchsorted(offsets, block_ids))
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/shards/{entry['file']}") as file:
            block = file.read_at(entry["n_bytes"], entry["offset"])
        try:
            doc_ids, ids, offsets = unpack_block(block)
        except CorruptBlockError as error:
            error.add_note(f"In {entry['file']} at byte {entry['offset']}")
            raise
        documents = from_bytes(ids, offsets * ID_TYPE.itemsize, pa.binary())
        columns = [doc_ids, entry["start"] + offsets[:-1], np.diff(offsets), documents]
        yield to_record_batch(columns, _DOCUMENT_SCHEMA)
