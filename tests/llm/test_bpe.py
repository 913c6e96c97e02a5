"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskmill.llm import bpe, jobs, pieces
from riskmill.llm.token_ids import library_encoder
from riskmill.operators.columns import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    library_ids,
    make_edge_case_rows,
    read_table_rows,
    tokenizer,
)
from tests.support import assert_same_rows, physical_plan

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
FRAGMENTS = [
    *(
        "a",
        "s",
        "t",
        "re",
        "ll",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x85",
        "\x1c",
    ),
    *(
        "é",
        "ÿ",
        "1",
        "²",
        "!",
        "....",
        "<|endoftext|>",
        "<|",
        "🙂",
        "中",
        "aaaa",
        "\u200b",
        "\0",
    ),
]


def index_encoder(tokenizer_json):
    definition = json.loads(tokenizer_json)
    return pieces.PieceEncoder(definition, bpe.MergeRules(definition).merge)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("make_encoder", [index_encoder, library_encoder])
def test_encoding_matches_reference_regardless_of_cache_state(
    make_encoder, monkeypatch
):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 4000)
    encode = make_encoder(pieces.read_tokenizer())
    rng = random.Random(1)
    for _ in range(6):
        chars = [chr(rng.randrange(0xE000, 0x20000)) for _ in range(200)]
        chars += [chr(rng.randrange(0xD800)) for _ in range(200)]
        choices = FRAGMENTS * 50 + chars
        texts = [
            "".join(rng.choices(choices, k=rng.randrange(14))) for _ in range(2000)
        ]
        assert encode(pa.array(texts)[7:]).to_pylist() == list(
            map(library_ids, texts[7:])
        )


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(create_documents_df(spark, rows, "ids", "_computed", "a.b"))
    result = bpe.decode(encoded_df, output="decoded")
    assert_same_rows(
        result.select("doc_id", "ids", "decoded", "_computed", "`a.b`").collect(),
        (
            (doc_id, library_ids(text), text or "", "extra", "extra")
            for doc_id, text, *_ in rows
        ),
    )
    assert bpe.decode(bpe.encode(create_documents_df(spark, []))).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(500)
    ]
    edge_cases = {None: "", (-1, None, 64, 2**31 - 1): "a"}
    ids_df = create_small_dataframe(
        spark, zip([*id_lists, *edge_cases]), "ids array<int>"
    )
    expected = [tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in bpe.decode(ids_df).collect()] == [
        *expected,
        *edge_cases.values(),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    (row,) = (
        bpe.encode(spark.sql("SELECT string(X'61FF62') AS text"))
        .select("ids")
        .collect()
    )
    assert row.ids == library_ids("a\ufffdb")


def test_non_byte_level_tokenizer_requires_library_encoder(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), WORD_BPE_PATH)
    expected = (
        Tokenizer.from_file(WORD_BPE_PATH)
        .encode("Two WORDS", add_special_tokens=False)
        .ids
    )
    encode = library_encoder(pieces.read_tokenizer(WORD_BPE_PATH))
    assert encode(pa.array(["", "Two WORDS"])).to_pylist() == [[], expected]


def test_job_matches_reference_digests_without_shuffle(spark, sample_dir):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids = library_ids(doc["text"])
        joined_ids = ",".join(map(str, ids))
        expected.append(
            (doc["doc_id"], len(ids), sha256(joined_ids), sha256(doc["text"]))
        )
    result = jobs.bpe_round_trip(spark, sample_dir)
    plan = physical_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 2
    assert_same_rows(result.collect(), expected)
