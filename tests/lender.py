"""Small lender tables for tests. All customers, amounts and invalid values are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskmill import schema

Rows = Sequence[Mapping[str, object]]

START = datetime(2025, 1, 30, 23, 59, 59, 999_999)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    **{source.name: source.landed_schema for source in schema.SOURCES},
    schema.SCORE_LOG: schema.SCORE_LOG_SCHEMA,
    schema.DELIVERY_FILES: schema.DELIVERY_FILES_SCHEMA,
}

_VALID_MONEY = [
    "0",
    "-$35.5",
    "$-35.50",
    "$1,200.50",
    "\xa0 7\t",
    "1.2e+03",
    ".5",
    "5.",
    " NaN",
    None,
]
_INVALID_MONEY = [
    "",
    "12d",
    "(4.00)",
    "€9",
    "1 200",
    "1e999",
    "inf",
    "0x1p3",
    "1_0",
    "١٢",
    '"$1,200"',
]
_CATEGORY_VARIANTS = {
    "account_status_code": [
        "ACT-1",
        "ACT-2",
        "ACT-3",
        "ACTIVE",
        "A01",
        "a01",
        "Active",
        "ACT-1 ",
    ],
    "employment_type": [
        "FT",
        "Full Time",
        "PT",
        "Part-time",
        "PART_TIME",
        "Self Emp",
        "CONTRACT",
    ],
    "loan_type": [
        " Personal\xa0",
        "HOME LOAN",
        "\tcc",
        "credit  card",
        "Mortgage\n",
        "auto",
    ],
}
_EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "nan",
        "NA",
        "Z",
        "b",
        "#x",
        "a,b",
        'say "hi"',
        '""',
        "back\\slash\\",
        " padded ",
    ),
    *("two\nlines", "cr\r\nlf\r", "e\N{COMBINING ACUTE ACCENT}", "é"),
    *("\N{FULLWIDTH TILDE}", "🙂", None),
]
_PROBABILITIES = [
    0.0,
    0.07,
    0.29,
    0.3,
    0.35,
    0.5,
    0.57,
    0.7,
    1.0,
    1.5,
    -0.1,
    math.nan,
    None,
]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build the named Arrow table. Omitted columns are null; ingestion metadata gets defaults."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    fields = [(column.strip("`"), _ARROW_TYPES[dtype]) for column, dtype in columns]
    rows_with_metadata = [
        {"batch": "train", "received_at": START, **row} for row in rows
    ]
    return pa.Table.from_pylist(rows_with_metadata, pa.schema(fields))


def write_tables(data_dir: Path, tables: Mapping[str, Rows | pa.Table]) -> str:
    """Write all tables to ``data_dir``; any missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        table = rows if isinstance(rows, pa.Table) else build_arrow_table(name, rows)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, pa.Table]:
    """Read all tables from ``data_dir`` so that a test can modify them."""
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in TABLE_SCHEMAS}


def make_edge_case_tables() -> dict[str, Rows]:
    """Generate tables of edge cases.

    Covers null and duplicate keys, customers in multiple batches, unusual strings, ties and
    boundary values.
    """
    rng = random.Random(7)
    tables = {}
    for source in schema.SOURCES:
        rows = [_make_edge_case_row(rng, source) for _ in range(160)]
        tables[source.name] = rows + rng.sample(rows, 15)
    events = [
        _make_edge_case_event(rng, score_id)
        for score_id in rng.sample(range(-50, 900), 600)
    ]
    base_event = {"model_name": "constant", "prob": 0.25, "scored_at": START}
    events += [
        {**base_event, "score_id": 1000 + n, "customer_id": n} for n in range(30)
    ]
    events += [
        {
            **base_event,
            "score_id": 2000,
            "customer_id": 1,
            "model_name": "silent",
            "prob": None,
        }
    ]
    tables[schema.SCORE_LOG] = events + rng.sample(events, 60)
    return tables


def _make_edge_case_row(rng: random.Random, source: schema.Source) -> dict[str, object]:
    row = {
        name: _make_edge_case_value(rng, source, name, dtype)
        for name, dtype in source.columns.items()
    }
    return {
        **row,
        source.key: rng.choice(
            [*range(-2, 70), *([] if source is schema.GEOGRAPHY else [None] * 4)]
        ),
        "batch": rng.choices(["train", "score", "pilot 1/2"], [6, 3, 1])[0],
        "received_at": START + timedelta(days=rng.randrange(3)),
    }


def _make_edge_case_value(
    rng: random.Random, source: schema.Source, column: str, dtype: str
) -> object:
    if column in source.money or column == "annual_income":
        is_invalid = rng.random() < 0.25 / max(len(source.money), 1)
        return rng.choice(
            _INVALID_MONEY
            if is_invalid
            else [*_VALID_MONEY, f"${rng.random() * 9e4:,.2f}"]
        )
    if column == schema.LABEL:
        return rng.choice([0, 0, 0, 0, 0, 1, 1, 2, None])
    return rng.choice(
        {
            "string": [*_CATEGORY_VARIANTS.get(column, []) * 3, *_EDGE_CASE_TEXTS],
            "double": [
                None,
                math.nan,
                0.0,
                -0.0,
                -2.5,
                3.0,
                rng.uniform(3, 3.001),
                rng.gauss(0, 1e6),
            ],
            "timestamp_ntz": [None, START, datetime(2025, 3, 30, 2, 30)],
        }.get(dtype, [None, 0, 999, rng.randrange(60)])
    )


def _make_edge_case_event(rng: random.Random, score_id: int) -> dict[str, object]:
    scored_at = START + timedelta(days=rng.randrange(4), microseconds=rng.randrange(2))
    return {
        "score_id": score_id,
        "customer_id": rng.choice([*range(-2, 80), *[None] * 4, *[7] * 40]),
        "model_name": rng.choice(
            ["champion", "champion", "challenger", "Champion", "old/1 =é"]
        ),
        "prob": rng.choice([*_PROBABILITIES, *(rng.random() for _ in range(10))]),
        "scored_at": scored_at,
        "received_at": scored_at
        + timedelta(hours=24, microseconds=rng.randrange(-1, 2)),
    }
