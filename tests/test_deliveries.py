"""Tests for delivery file ingestion. All file contents, including corrupt ones, are synthetic."""

import csv
import io
import math
import random
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskmill.plans import cleaning_sql, ingest
from riskmill.schema import (
    APPLICATIONS,
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    FINANCIALS,
    GEOGRAPHY,
    LOANS,
    SOURCES,
)
from riskmill.sources import deliveries
from tests import files, lender
from tests.support import assert_same_rows, run_sql

INGEST_JOBS = (
    ingest.ingest_application_csv,
    ingest.ingest_demographics_csv,
    ingest.ingest_financial_jsonl,
    ingest.ingest_geographic_xml,
    ingest.ingest_loan_workbooks,
    ingest.ingest_credit_history_parquet,
)
QUARANTINED = deliveries.QUARANTINED
UNREADABLE = [deliveries.UNREADABLE_FILE]
NO_RECORDS = [deliveries.NO_RECORDS]


def make_file_row(file_id, delivery_id, source_name, content):
    content = content.encode() if isinstance(content, str) else content
    ids = {"file_id": file_id, "delivery_id": delivery_id}
    return {
        **ids,
        "source_name": source_name,
        "file_name": "sent",
        "file_bytes": content,
    }


def read(spark, source, columns, *contents):
    """Return a list per file with each record's ``columns`` if accepted, or its outcome if not."""
    rows = [
        make_file_row(index, 1, source.name, content)
        for index, content in enumerate(contents)
    ]
    files_df = spark.createDataFrame(lender.build_arrow_table("delivery_files", rows))
    results = [[] for _ in contents]
    for row in deliveries.read_records(files_df, source).collect():
        is_accepted = row.outcome == deliveries.ACCEPTED
        assert (row.reason is None) == (
            is_accepted or row.outcome == deliveries.NO_RECORDS
        )
        results[row.file_id].append(
            tuple(row[name] for name in columns) if is_accepted else row.outcome
        )
    return results


@pytest.fixture(scope="module")
def decoded(sample_dir):
    """Parse the sample files with the Python reference reader, keyed by delivery and source."""
    sources = {source.name: source for source in SOURCES}
    result = defaultdict(dict)
    for file in lender.read_tables(sample_dir)["delivery_files"].to_pylist():
        name = file["source_name"]
        result[file["delivery_id"]][name] = files.decode(
            sources[name], file["file_bytes"]
        )
    return result


@pytest.mark.parametrize(
    "job, source", list(zip(INGEST_JOBS, SOURCES)), ids=[s.name for s in SOURCES]
)
def test_ingest_matches_reference_reader(
    spark, sample_dir, decoded, tmp_path, job, source
):
    by_delivery = {
        delivery: by_source[source.name]
        for delivery, by_source in decoded.items()
        if source.name in by_source
    }
    records = [
        (delivery, record)
        for delivery, parsed in by_delivery.items()
        for record in parsed or []
    ]
    expected = [(delivery, *record.values()) for delivery, record in records if record]
    assert_same_rows(job(spark, sample_dir, tmp_path).collect(), expected)
    outcomes = pq.read_table(tmp_path / "records")["outcome"].to_pylist()
    assert outcomes.count(QUARANTINED) == len(records) - len(expected)
    assert outcomes.count(deliveries.UNREADABLE_FILE) == list(
        by_delivery.values()
    ).count(None)


def test_validation_matches_reference_reader(spark, sample_dir, decoded):
    expected = []
    for delivery, by_source in decoded.items():
        accepted = all(by_source.get(source.name) is not None for source in SOURCES)
        for name in (source.name for source in SOURCES):
            records = by_source.get(name) or []
            status = (
                "absent"
                if name not in by_source
                else "unreadable" if by_source[name] is None else "ok"
            )
            invalid_count = records.count(None)
            expected.append(
                (
                    delivery,
                    name,
                    status,
                    len(records) - invalid_count,
                    invalid_count,
                    accepted,
                )
            )
    assert_same_rows(ingest.delivery_validation(spark, sample_dir).collect(), expected)


def test_findings_identify_each_invalid_record_and_file(spark, sample_dir, decoded):
    expected = []
    for delivery, by_source in decoded.items():
        for name, records in by_source.items():
            numbered = (
                [(None, None)] if records is None else enumerate(records, start=1)
            )
            expected += [
                (delivery, name, number)
                for number, record in numbered
                if record is None
            ]
    findings = ingest.delivery_findings(spark, sample_dir).collect()
    assert_same_rows(
        ((f.delivery_id, f.source_name, f.record_number) for f in findings), expected
    )
    assert all(
        f.reason and bool(f.record_text) == (f.outcome == QUARANTINED) for f in findings
    )


def test_master_from_files_treats_each_delivery_as_a_batch(
    spark, sample_dir, decoded, tmp_path
):
    tables = defaultdict(list)
    for delivery, by_source in decoded.items():
        if all(by_source.get(source.name) is not None for source in SOURCES):
            for source in SOURCES:
                for record in filter(None, by_source[source.name]):
                    money = {
                        n: repr(record[n])
                        for n in source.money
                        if record[n] is not None
                    }
                    tables[source.name].append(
                        {**record, **money, "batch": str(delivery)}
                    )
    _, master = run_sql(
        cleaning_sql.CUSTOMER_MASTER, lender.write_tables(tmp_path, tables)
    )
    assert master
    assert_same_rows(
        ingest.customer_master_from_files(spark, sample_dir).collect(),
        ((int(batch), *rest) for batch, *rest in master),
    )


def test_validation_handles_unknown_sources_and_empty_or_corrupt_files(spark, tmp_path):
    rows = [
        make_file_row(1, 1, "Demographics", "cust_id\n1"),
        make_file_row(2, 2, "demographics", "cust_id\n"),
        make_file_row(3, 2, "loan_details", b"PK\x03\x04"),
    ]
    data_dir = lender.write_tables(tmp_path, {"delivery_files": rows})
    report = ingest.delivery_validation(spark, data_dir).collect()
    assert len(report) == 12 and {row[3:] for row in report} == {(0, 0, False)}
    assert {row[:3] for row in report if row.file_status != "absent"} == {
        (2, "demographics", "ok"),
        (2, "loan_details", "unreadable"),
    }
    assert ingest.customer_master_from_files(spark, data_dir).collect() == []


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_large_file_is_read_without_truncation(spark, source):
    keys = range(30_000)
    table = lender.build_arrow_table(source.name, [{source.key: key} for key in keys])
    assert read(spark, source, [source.key], files.encode(source, table)) == [
        list(zip(keys))
    ]


def test_csv_quoting_and_line_endings(spark):
    long_note = 'a "b",\r\n\\' * 20_000
    quoted_note = long_note.replace('"', '""')
    assert read(
        spark,
        APPLICATIONS,
        ["customer_ref", "officer_note"],
        f'\N{BYTE ORDER MARK}officer_note,extra,"customer_ref"\r\n"{quoted_note}",x,1\r\n\r\n',
        '\ncustomer_ref,officer_note\n1, né \n2,6" nail\n3,""\n4\nNA,"N/A"\n,\n5,""""\n6, NA',
        'customer_ref,officer_note\n1,a,\n2,"a"b\n3,fine\n4,"cut off\n5,x',
    ) == [
        [(1, long_note)],
        [
            (1, " né "),
            (2, '6" nail'),
            (3, None),
            (4, None),
            (None, None),
            (None, None),
            (5, '"'),
            (6, " NA"),
        ],
        [QUARANTINED, QUARANTINED, (3, "fine"), QUARANTINED],
    ]


def test_csv_round_trips_random_text(spark):
    rng = random.Random(11)
    columns = ["education", "cust_id", "marital_status"]
    contents = []
    expected = []

    def generate_text():
        return "".join(rng.choices('a ,"\r\n\\é\x85\0', k=rng.randrange(6))) or None

    for _ in range(300):
        rows = [
            (generate_text(), key, generate_text())
            for key in range(rng.randrange(1, 6))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        dialect = {"quoting": quoting, "lineterminator": rng.choice(["\n", "\r\n"])}
        csv.writer(buffer := io.StringIO(), **dialect).writerows([columns, *rows])
        contents.append(buffer.getvalue())
        expected.append(rows)
    assert read(spark, DEMOGRAPHICS, columns, *contents) == expected


def test_corrupt_files_do_not_fail_the_job(spark, tiny_dir, tmp_path):
    rng, rows = random.Random(13), []
    for index, file in enumerate(
        lender.read_tables(tiny_dir)["delivery_files"].to_pylist() * 100
    ):
        content = bytearray(file["file_bytes"])
        for _ in range(rng.randrange(1, 4)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        rows.append(make_file_row(index, index, file["source_name"], bytes(content)))
    data_dir = lender.write_tables(tmp_path, {"delivery_files": rows})
    report_df = ingest.delivery_validation(spark, data_dir)
    assert report_df.filter("file_status != 'absent'").count() == len(rows)
    assert ingest.delivery_findings(spark, data_dir).collect()


def test_csv_casts_types_and_quarantines_invalid_values(spark):
    header = "customer_ref,default,applied_at,random_noise_1\n"
    valid_line = "9007199254740993,+1,2025-03-30 02:30:00,-1e-3\n"
    invalid_lines = [
        "x",
        "1.5",
        "1,2147483648",
        "1,0,2025-02-30 00:00:00",
        "1,0,2025-01-01",
        "1,0,,12d",
    ]
    columns = [
        "customer_ref",
        "defaulted",
        "applied_at",
        "random_noise_1",
        "autopay_flag",
    ]
    assert read(
        spark, APPLICATIONS, columns, header + valid_line + "\n".join(invalid_lines)
    ) == [
        [
            (9007199254740993, 1, datetime(2025, 3, 30, 2, 30), -0.001, None),
            *[QUARANTINED] * len(invalid_lines),
        ]
    ]


def test_csv_recognizes_only_supported_null_tokens_and_line_endings(spark):
    text = "cust_id,employment_length,education\n1,NAN,a\n1, nan ,a\n2,nan,a\r\n3,1.5,x\ry\n"
    columns = ["cust_id", "employment_length", "education"]
    assert read(spark, DEMOGRAPHICS, columns, text) == [
        [QUARANTINED, QUARANTINED, (2, None, "a"), (3, 1.5, "x\ry")]
    ]


def test_unreadable_csv_files(spark):
    contents = [
        "",
        "\n\n",
        "age\n30",
        "CUST_ID\n1",
        b"cust_id,education\n1,\xff",
        "cust_id",
    ]
    assert read(spark, DEMOGRAPHICS, [], *contents) == [*[UNREADABLE] * 5, NO_RECORDS]


def test_jsonl_parsing(spark):
    expected_by_line = {
        '{"cust_num": 1, "monthly_income": "$1,200.50", "credit_utilization": 1}': (
            1,
            1200.5,
            1.0,
        ),
        '{"monthly_income": 1.5e3, "other": {"cust_num": ["}"]}}\r': (
            None,
            1500.0,
            None,
        ),
        ' {"cust_num": null, "monthly_income": " NaN"} ': (None, None, None),
        "{}": (None, None, None),
        '{"cust_num": 1, "monthly_inc': QUARANTINED,
        '{"cust_num": 1} {"cust_num": 2}': QUARANTINED,
        '{"cust_num": 1}, {"cust_num": 2}': QUARANTINED,
        '{"cust_num": 1}]}': QUARANTINED,
        '{"cust_num":1}], "x":[': QUARANTINED,
        '{"cust_num":1}], "x":[0': QUARANTINED,
        '{"cust_num":1}, {}]}': QUARANTINED,
        '[{"cust_num": 1}]': QUARANTINED,
        "{'cust_num': 1}": QUARANTINED,
        "null": QUARANTINED,
        '""': QUARANTINED,
        "7": QUARANTINED,
        '{"cust_num": "1"}': QUARANTINED,
        '{"cust_num": 1.0}': QUARANTINED,
        '{"cust_num": 99999999999999999999}': QUARANTINED,
        '{"monthly_income": ""}': QUARANTINED,
        '{"monthly_income": true}': QUARANTINED,
        '{"monthly_income": [1]}': QUARANTINED,
        '{"credit_utilization": "0.5"}': QUARANTINED,
        '{"credit_utilization": "NaN"}': QUARANTINED,
        '{"credit_utilization": ""}': QUARANTINED,
    }
    columns = ["cust_num", "monthly_income", "credit_utilization"]
    assert read(
        spark, FINANCIALS, columns, "\n \r\n".join(expected_by_line), "", " \n\t"
    ) == [
        list(expected_by_line.values()),
        UNREADABLE,
        UNREADABLE,
    ]


def test_xml_parsing(spark):
    def build_customer(inner_xml, value="1.5"):
        numeric_elements = (
            f"<{name}>{value}</{name}>" for name in list(GEOGRAPHY.columns)[2:]
        )
        return f"<customer>{inner_xml}{''.join(numeric_elements)}</customer>"

    expected_by_record = {
        build_customer("<state> A &amp;<!-- x --> &#233;</state><id> 1 </id><note/>"): (
            1,
            " A & é",
            1.5,
        ),
        build_customer("<id>2</id><id>3</id><state/>", value="NaN"): (2, None, None),
        build_customer("<id>4</id><state><![CDATA[NA]]></state>"): (4, "NA", 1.5),
        build_customer("<id>5</id>"): QUARANTINED,
        build_customer("<id>5.5</id><state/>"): QUARANTINED,
        build_customer("<id/><state/>"): QUARANTINED,
        build_customer("<id>6</id><state/>", value=""): QUARANTINED,
        build_customer("<id>7</id><state/>", value="tbd"): QUARANTINED,
        build_customer("<id>7</id><state/>", value="nan"): QUARANTINED,
    }
    document = f"<all>{''.join(expected_by_record)}<old>{build_customer('<id>8</id><state/>')}</old></all>"
    columns = ["id", "state", "housing_price_index"]
    assert read(
        spark, GEOGRAPHY, columns, document, "<all/>", document[:-3], document + "x", ""
    ) == [
        list(expected_by_record.values()),
        NO_RECORDS,
        *[UNREADABLE] * 3,
    ]


def test_workbook_parsing(spark):
    header = ["loan_amount", " customer_id\xa0", "extra", "loan_term", "loan_use"]
    shared_strings = (
        "<si><r><t>new </t></r><r><t>car_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    cases = [
        (["$1,200.50", 1, "x", 48.0, " roof "], (1, 1200.5, 48, " roof ")),
        ([1.5e-7, "NA", None, None, 12], (None, 1.5e-7, None, "12")),
        (
            '<c/><c><v>5.005001317E9</v></c><c r="E4" t="s"><v>0</v></c>',
            (5005001317, None, None, "new car\r"),
        ),
        (["pending", 1], QUARANTINED),
        ([5, "1"], QUARANTINED),
        ([5, 1, None, 4.5], QUARANTINED),
        ('<c r="B9" t="b"><v>1</v></c>', QUARANTINED),
        ('<c r="A10" t="b"><v>1</v></c>', QUARANTINED),
        ('<c r="E11" t="b"><v>0</v></c>', (None, None, None, "FALSE")),
    ]
    workbook = files.build_workbook(
        [header, [], *(row for row, _ in cases)], shared_strings
    )
    columns = ["customer_id", "loan_amount", "loan_term", "loan_use"]
    edge_cases = [
        files.build_workbook([header]),
        files.build_workbook([["loan_use"], ["x"]]),
        files.build_workbook([]),
    ]
    assert read(spark, LOANS, columns, workbook, *edge_cases, workbook[:-30], b"") == [
        [expected for _, expected in cases],
        NO_RECORDS,
        *[UNREADABLE] * 4,
    ]


def test_parquet_parsing(spark):
    table = pa.table(
        {"x": ["a", "b"], "credit_score": [math.nan, 700], "customer_number": [1, None]}
    )
    valid_file = files.parquet(table)
    edge_cases = [
        files.parquet(table.slice(0, 0)),
        files.parquet(table.drop_columns("customer_number")),
    ]
    columns = ["customer_number", "credit_score", "avg_account_age"]
    assert read(
        spark, CREDIT_HISTORY, columns, valid_file, *edge_cases, valid_file[:-9], b""
    ) == [
        [(1, None, None), (None, 700.0, None)],
        NO_RECORDS,
        *[UNREADABLE] * 3,
    ]
