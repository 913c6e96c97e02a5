"""Split and parse CSV and JSON Lines records with Spark's built-in string and JSON functions."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit

from riskmill.schema import Source, to_ddl, quoted
from riskmill.sources.records import (
    RECORD_FAULT,
    RECORD_TEXT,
    replace_null_tokens,
    convert_cells,
)

# A CSV field is zero or more quoted segments (a doubled quote starts the next one) followed by
# unquoted text, where a lone CR is a literal character. Possessive quantifiers prevent
# backtracking, so matching takes linear time and constant stack space.
_UNQUOTED_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"[^"]*+"?+)*+{_UNQUOTED_TEXT}'
_VALID_FIELD = rf'(?:(?:"[^"]*+")++|(?!"){_UNQUOTED_TEXT})'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def csv_lines_sql(text: str) -> str:
    """Return SQL that splits CSV ``text`` into records, header first, skipping blank lines."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def csv_fields_sql(line: str) -> str:
    """Return SQL that splits a CSV record into fields, preserving their quotes."""
    quote_aware_split = f"regexp_extract_all(concat(',', {line}), r',({_FIELD})', 1)"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote_field_sql(field: str) -> str:
    """Return SQL that strips a CSV field's enclosing quotes and unescapes doubled quotes."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def csv_error_sql(line: str, fields: str, header_width: str) -> str:
    """Return SQL for a record's parse error (bad quoting or too many fields), or null if valid."""
    return f"""
        CASE WHEN contains({line}, '"') AND {line} NOT RLIKE r'{_VALID_RECORD}'
                  THEN 'a quote is misplaced or not closed'
             WHEN size({fields}) > {header_width} THEN 'more fields than the header' END"""


def parse_csv_records(lines_df: DataFrame, source: Source) -> DataFrame:
    """Parse ``record_text`` into typed columns using each row's ``_positions`` and ``_width``.

    ``_positions`` holds each source column's position in that file's header, or null if missing.
    """
    selected_fields = (
        "transform(_positions, position -> try_element_at(_fields, position))"
    )
    cells_df = (
        lines_df.selectExpr("*", f"{csv_fields_sql(RECORD_TEXT)} AS _fields")
        .selectExpr(
            "*",
            f"{csv_error_sql(RECORD_TEXT, '_fields', '_width')} AS {RECORD_FAULT}",
            f"transform({selected_fields}, field -> {unquote_field_sql('field')}) AS _cells",
        )
        .selectExpr(
            "* EXCEPT (_positions, _width, _fields, _cells)",
            *(
                f"_cells[{index}] AS {quoted(name)}"
                for index, name in enumerate(source.columns)
            ),
        )
    )
    return convert_cells(replace_null_tokens(cells_df, source), source)


def parse_json_records(lines_df: DataFrame, source: Source) -> DataFrame:
    """Parse ``record_text``, which must be exactly one JSON object, into typed columns.

    Money columns are declared as strings, so they accept both JSON numbers and JSON strings.
    """
    # The JSON parser stops after the first value, so an envelope is needed to detect trailing data.
    # The sentinel key is random, so a line cannot appear valid by closing the envelope itself.
    sentinel = f"seal_{uuid.uuid4().hex}"
    envelope = concat(
        lit(f'{{"{sentinel}": ['), RECORD_TEXT, lit(f', {{"{sentinel}": true}}]}}')
    )
    schema = f"{sentinel} array<struct<{to_ddl(source.columns)}, {sentinel} boolean>>, damage string"
    record, trailer = (f"get(_json.{sentinel}, {index})" for index in range(2))
    options = {**_STRICT_JSON, "columnNameOfCorruptRecord": "damage"}
    fault_sql = f"""
        CASE WHEN {RECORD_TEXT} IS NULL THEN NULL
             WHEN {trailer}.{sentinel} AND _json.damage IS NULL AND {record} IS NOT NULL THEN NULL
             WHEN json_object_keys({RECORD_TEXT}) IS NULL THEN 'not a complete JSON object'
             ELSE 'not one JSON object with the declared types' END"""
    return (
        lines_df.withColumn("_json", from_json(envelope, schema, options))
        .selectExpr(
            "*",
            f"{fault_sql} AS {RECORD_FAULT}",
            *(f"{record}.{quoted(name)} AS {quoted(name)}" for name in source.columns),
        )
        .drop("_json")
    )
