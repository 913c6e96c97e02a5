"""Small test corpora. All languages and text, including junk and toxic text, are synthetic."""

import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from riskmill.llm.pieces import read_tokenizer
from riskmill.operators.columns import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ["kra", "sk", "tor", "vik", "ul", "hå", "bj", "ørn"],
    "south": ["ma", "li", "so", "pe", "ña", "qui", "ção", "du"],
    "east": ["жи", "ко", "ва", "ны", "щё", "ру", "ль", "ця"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "it's we'll 'tis ''s I'M they're\n\n  x \xa0y\u3000 z \x85\x1c end  ",
    "a<|endoftext|>b <|endoftext|> <|endo",
    "İstanbul ÀÉ ÿ 中文 🙂👩‍👩‍👧 é ½ ٣٤ \0",
    "12345 !!! ### $$$",
    "a" * 3001,
    "same line\nsame line\n\n \n \nsame line \nsame line",
]


def generate_text(rng: random.Random, lang: str = "north", words: int = 120) -> str:
    """Generate sentences from random syllables of the given language."""
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    separators = [" ", ", ", ". ", ".\n"]
    return "".join(word + rng.choices(separators, [20, 1, 1, 1])[0] for word in tokens)


def make_near_duplicates(rng: random.Random, text: str, num_copies: int) -> list[str]:
    """Return copies of ``text``, each with one random word replaced."""
    words = text.split(" ")
    positions = rng.choices(range(len(words)), k=num_copies)
    return [
        " ".join([*words[:i], generate_text(rng, words=1), *words[i + 1 :]])
        for i in positions
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unusual and very long texts, duplicate texts, rows and IDs, and nulls."""
    rng = random.Random(3)
    duplicate_text = generate_text(rng)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, words=60_000),
        duplicate_text,
        duplicate_text,
    ]
    rows = [(i - 2, text, "north", "web") for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (3, generate_text(rng), None, None),
        (None, generate_text(rng), "south", None),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a three-partition documents DataFrame, with extra columns to test name collisions."""
    extra_exprs = (f"'extra' AS `{name}`" for name in extra_columns)
    return (
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def make_document_rows(texts: list[str | None], lang: str = "north") -> list[tuple]:
    """Convert texts to document rows with sequential IDs."""
    return [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)]


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def store(data_dir: Path, table_name: str, table: DataFrame | pa.Table) -> str:
    """Write a table to ``data_dir`` as Parquet and return the directory path."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


@cache
def tokenizer() -> Tokenizer:
    """Load the Hugging Face tokenizer used as the reference for token IDs."""
    return Tokenizer.from_str(read_tokenizer())


def library_ids(text: str | None) -> list[int]:
    """Return the token IDs of ``text`` from the reference tokenizer."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
