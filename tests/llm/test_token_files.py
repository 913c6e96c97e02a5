"""Test the range coder and lossless round trips through token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from xxhash import xxh64_intdigest

from riskmill.llm import jobs, range_coder, token_files
from riskmill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    create_documents_df,
    library_ids,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support import assert_same_rows


def bits_per_id(token_ids):
    token_ids = np.asarray(token_ids, "<u4")
    compressed = range_coder.compress(token_ids)
    assert np.array_equal(range_coder.decompress(compressed), token_ids)
    return 8 * len(compressed) / len(token_ids)


def compute_reference_layout(rows, eos_id):
    """Compute each document's ID, start offset, token count and token bytes without Spark."""
    signed_hash = {
        row[1]: xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63 for row in rows
    }
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], signed_hash[row[1]])
    )
    token_arrays = [
        np.array([*library_ids(text), eos_id], "<u4") for _, text, *_ in rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(tokens), tokens.tobytes())
        for row, offset, tokens in zip(rows, offsets, token_arrays)
    ]


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 5000, 300_000])
@pytest.mark.parametrize("alphabet", [1, 3, 50_000, range_coder.ID_LIMIT])
def test_range_coder_round_trips_random_ids(size, alphabet):
    bits_per_id(np.random.default_rng(size).integers(alphabet, size=size))


def test_each_context_order_meets_compression_target():
    rng, size = np.random.default_rng(0), 200_000
    assert bits_per_id(rng.choice(3, size, p=[0.5, 0.25, 0.25])) < 1.5 + 0.45
    assert bits_per_id(rng.integers(1024, size=size)) < 10 + 0.3
    # One token of context predicts the next ID in a cycle; a repeated passage needs two.
    assert bits_per_id(np.resize(rng.permutation(1000), size)) < 0.6
    passage = rng.integers(200, size=3001)
    assert bits_per_id(np.resize(passage, size)) < 1.5


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="below"):
        range_coder.compress(np.array([range_coder.ID_LIMIT]))


def test_detects_block_corruption_at_every_byte_offset():
    doc_ids = pa.array([None, -(2**63), 2**63 - 1])
    block = token_files.pack_block(
        doc_ids, np.arange(9, dtype="<u4"), np.array([0, 2, 3, 9])
    )
    assert token_files.unpack_block(block)[0] == doc_ids
    for offset in range(len(block)):
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupted in (block[:offset], flipped):
            with pytest.raises(token_files.CorruptBlockError):
                token_files.unpack_block(corrupted)


def test_edge_case_rows_round_trip_in_order_across_blocks_and_shards(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "with space"
    index_df = write_token_files(
        create_documents_df(spark, rows, "ids", "start"), output_dir, 7, block_ids=100
    )
    assert index_df.count() > 3
    # Simulate a partial shard left by a failed task.
    (output_dir / "shards" / "shard-0000000-lost.ids").write_bytes(b"half a blo")
    assert_same_rows(
        read_token_files(spark, output_dir).collect(), compute_reference_layout(rows, 7)
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), output_dir, 7)

    (output_dir / "shards" / index_df.first().file).write_bytes(b"overwritten")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, output_dir).collect()


def test_empty_dataframe_round_trips(spark, tmp_path):
    assert (
        write_token_files(create_documents_df(spark, []), tmp_path, 0).collect() == []
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_round_trip_job_matches_reference_tokenizer(
    spark, sample_dir, tmp_path, many_partitions
):
    expected = compute_reference_layout(
        [(d["doc_id"], d["text"]) for d in read_table_rows(sample_dir, "documents")], 0
    )
    assert_same_rows(
        jobs.token_file_round_trip(spark, sample_dir, tmp_path).collect(),
        ((*row[:3], zlib.crc32(row[3])) for row in expected),
    )
    shard_sizes = [shard.stat().st_size for shard in (tmp_path / "shards").iterdir()]
    assert len(shard_sizes) > 1 and 8 * sum(shard_sizes) < 9 * sum(
        row[2] for row in expected
    )
