"""Tests for loading full extract files into landing tables, and for the CLI."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PySparkException

from riskmill import cli
from riskmill.plans import cleaning, cleaning_sql, portfolio_sql, scoring
from riskmill.schema import (
    APPLICATIONS,
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    FINANCIALS,
    GEOGRAPHY,
    LOANS,
    SOURCES,
)
from riskmill.sources.files import (
    scan_source,
    read_whole_files,
    with_discovered_columns,
)
from riskmill.sources.tables import land, read_landed_table
from riskmill.streaming.assembly import stream_application_assembly
from tests import files, lender
from tests.support import assert_matches_sql, assert_same_rows


def scan_extract(spark, tmp_path, source, content, *columns):
    path = tmp_path / f"extract.{source.file_format}"
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    source = with_discovered_columns(spark, str(path), source)
    rows = (
        scan_source(spark, str(path), source).select("record_fault", *columns).collect()
    )
    return [error or tuple(values) for error, *values in rows]


def test_extracts_land_incrementally_without_duplicates_and_feed_jobs(
    spark, tiny_dir, bundle_dir, tmp_path
):
    tables = lender.read_tables(tiny_dir)
    for batch in ("train", "score"):
        (tmp_path / batch).mkdir()
        for source in SOURCES:
            content = files.encode(
                source, tables[source.name].filter(pc.field("batch") == batch)
            )
            (tmp_path / batch / f"{source.name}.{source.file_format}").write_bytes(
                content
            )
    landing_dir = f"{tmp_path}/landed"
    output_dir = f"{tmp_path}/output"

    cli.main(["land", f"train={tmp_path}/train", "--data", landing_dir])
    cli.main(
        [
            "land",
            f"train={tmp_path}/train",
            f"score={tmp_path}/score",
            "--data",
            landing_dir,
        ]
    )
    cli.main(["run", "class_balance", "--data", landing_dir, "--output", output_dir])

    # CSV files and workbooks cannot distinguish empty strings or null tokens from null.
    for source in (APPLICATIONS, DEMOGRAPHICS, LOANS):
        tables[source.name] = [
            {
                name: None if value in files.NULL_TOKENS else value
                for name, value in row.items()
            }
            for row in tables[source.name].to_pylist()
        ]
    reference_dir = lender.write_tables(tmp_path / "sent", tables)
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/result"),
        portfolio_sql.CLASS_BALANCE,
        reference_dir,
    )
    assert_matches_sql(
        cleaning.customer_master(spark, landing_dir),
        cleaning_sql.CUSTOMER_MASTER,
        reference_dir,
    )
    for job in (
        lambda data_dir: scoring.score_and_decide(
            spark, data_dir, bundle_dir=bundle_dir
        ),
        lambda data_dir: stream_application_assembly(spark, data_dir).select(
            "customer_ref", "awaited"
        ),
    ):
        assert_same_rows(job(landing_dir).collect(), job(reference_dir).collect())


def test_landing_allows_schema_evolution_and_rejects_non_landing_tables(
    spark, tmp_path
):
    for landing, columns in [
        ("a", ["id"]),
        ("b", ["id", "'x' AS note"]),
        ("b", ["id + 1 AS id"]),
    ]:
        land(spark.range(1).selectExpr(*columns), tmp_path, "numbers", landing)
    assert read_landed_table(spark, tmp_path, "numbers").sort("landing").collect() == [
        (0, None, "a"),
        (0, "x", "b"),
    ]
    spark.range(1).write.parquet(f"{tmp_path}/foreign.parquet")
    with pytest.raises(ValueError, match="not made by landing"):
        land(spark.range(1), tmp_path, "foreign", "a")


def test_csv_part_files_allow_any_column_order(spark, tmp_path):
    parts = ["cust_id,age\n1,30", "\nage,cust_id,desk\n40,2,x", "cust_id,age\n3,50"]
    for name, text in zip(["a", "b [2] 5%", "c"], parts):
        (tmp_path / f"{name}.csv").write_text(text)
    source = with_discovered_columns(spark, str(tmp_path), DEMOGRAPHICS)
    df = scan_source(spark, str(tmp_path), source).select(
        "cust_id", "age", "desk", "record_fault"
    )
    assert sorted(df.collect()) == [
        (1, 30, None, None),
        (2, 40, "x", None),
        (3, 50, None, None),
    ]


def test_csv_extract_pads_short_records_and_flags_long_ones(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}annual_income,cust_id,age\r\n"
    text = header + '"""$1,200""",1,NA\r\n"a\nb",2\r\n,3,4,5\r\n,4,old'
    assert scan_extract(
        spark, tmp_path, DEMOGRAPHICS, text, "cust_id", "annual_income", "age"
    ) == [
        (1, '"$1,200"', None),
        (2, "a\nb", None),
        "more fields than the header",
        "age is not of type int",
    ]


def test_json_extract_preserves_raw_money_strings_for_cleaning(spark, tmp_path):
    text = '{"cust_num": 1, "monthly_income": "$5"}\n\n{"monthly_income": 2.5}\n{"cust_num": '
    assert scan_extract(
        spark, tmp_path, FINANCIALS, text, "cust_num", "monthly_income"
    ) == [
        (1, "$5"),
        (None, "2.5"),
        "not a complete JSON object",
    ]


@pytest.mark.parametrize(
    "source, content",
    [
        (DEMOGRAPHICS, "cust_id, desk.no \n1,7"),
        (FINANCIALS, '{"desk.no": 7, "cust_num": 1}'),
        (LOANS, files.build_workbook([["customer_id", " desk.no"], [1, 7]])),
        (
            CREDIT_HISTORY,
            files.parquet(pa.table({"customer_number": [1], "desk.no": ["7"]})),
        ),
    ],
    ids=["csv", "jsonl", "xlsx", "parquet"],
)
def test_undeclared_columns_are_preserved(spark, tmp_path, source, content):
    assert scan_extract(spark, tmp_path, source, content, source.key, "`desk.no`") == [
        (1, "7")
    ]


def test_xml_extract_requires_every_element(spark, tmp_path):
    text = "<all><customer><id>1</id></customer></all>"
    assert scan_extract(spark, tmp_path, GEOGRAPHY, text) == ["state is absent"]
    assert (
        scan_extract(
            spark, tmp_path, GEOGRAPHY, '<?xml version="1.0"?><all n="0"/><!-- none -->'
        )
        == []
    )


def test_extract_fails_on_missing_key_column_or_truncated_file(spark, tmp_path):
    with pytest.raises(ValueError, match="cust_id"):
        scan_extract(spark, tmp_path, DEMOGRAPHICS, "age\n30")
    for suffix in ("", "<custo", "</al", "<note>x</note>"):
        with pytest.raises(ValueError, match="Cannot read .*extract.xml"):
            scan_extract(
                spark,
                tmp_path,
                GEOGRAPHY,
                f"<all><customer><id>1</id></customer>{suffix}",
            )
    with pytest.raises(PySparkException, match="Cannot read .*extract.xlsx"):
        scan_extract(
            spark, tmp_path, LOANS, files.build_workbook([["customer_id"], [1]])[:-30]
        )


def test_cli_lists_jobs_and_validates_arguments(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS)
    with pytest.raises(SystemExit, match="does not use a stored model"):
        cli.main(
            [
                "run",
                "class_balance",
                "--data",
                "in",
                "--output",
                "out",
                "--bundle",
                "model",
            ]
        )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    contents = {
        f"part {index}.csv": b"x" * (index % 50) for index in range(100 * parallelism)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_whole_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= 2 * parallelism
    actual = [
        (name.rpartition("/")[2], bytes(content))
        for name, content in files_df.collect()
    ]
    assert sorted(actual) == sorted(contents.items())
