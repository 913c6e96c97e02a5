"""Write WARC archives, convert them to a seekable format, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
Normalisation decompresses the stream once, rewrites each record as a separate gzip member, and
writes a sidecar offset index in JSON Lines. Any task can then fetch any record. Files are streamed,
so a task holds only one record in memory at a time, regardless of archive size.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from riskmill.llm.batches import rows_to_batches, map_batches, iter_text_chunks
from riskmill.llm.storage import new_file, open_file
from riskmill.llm.warc_records import (
    PAGE_FIELD,
    REFERRED_PAGE_FIELD,
    REVISIT,
    MalformedRecordError,
    Record,
    base32_sha1,
    build_page_record,
    split_payload,
    stream_records,
    parse_int,
)
from riskmill.operators.skew import join_lookup
from riskmill.runtime import checkpoint, qualify_path, stage

COMPRESSION_LEVEL = 1
INDEX_SUFFIX = ".idx"

_BUFFER_BYTES = 1 << 20
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"

_FILE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_REPORT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows as WARC records, one gzip stream per partition.

    Returns each file's ``path`` and ``n_records``, excluding files left by failed task attempts.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response record and the others as revisit records that reference it. Rows
    tied for that ID are all responses, and a null ID ranks lowest.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Other columns are
    ignored, and an empty DataFrame produces no files.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = make_valid_utf8(col("url").cast("string"))
    df = pages_df.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    duplicates_df = checkpoint(
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    records_df = join_lookup(df, duplicates_df, "digest").selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(page_id <=> response, NULL, response) AS refers_to",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_stream, qualify_path(pages_df.sparkSession, folder), date, level
    )
    return stage(map_batches(records_df, write, _FILE_SCHEMA))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file in a folder or glob without reading its contents."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select("path")


def normalise_archives(
    files_df: DataFrame, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each ``path`` into ``folder`` as an indexed archive with one gzip member per record.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Records of every type are
    preserved byte for byte. Null paths are skipped and duplicate paths are processed once.

    Returns a report, also written under ``_report``, with each ``path``, its new ``archive``,
    ``n_records`` and ``error``. For a corrupt source, the records before the corruption are kept
    and the failure is reported in ``error``. Archive names and contents depend only on the source,
    so the rewrite is idempotent across task retries and reruns.
    """
    spark = files_df.sparkSession
    folder = qualify_path(spark, folder)
    paths_df = checkpoint(files_df.select("path").dropna().distinct())
    partitioned_df = paths_df.repartitionByRange(max(paths_df.count(), 1), "path")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return rows_to_batches(
            (_normalise_archive(path, folder, level) for path in paths), _REPORT_SCHEMA
        )

    report_path = f"{folder}/_report/{uuid.uuid4().hex}"
    map_batches(partitioned_df, normalise_partition, _REPORT_SCHEMA).write.parquet(
        report_path
    )
    return spark.read.parquet(report_path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ID, type and URL from index files."""
    folder = qualify_path(spark, folder)
    index_df = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index_df.withColumn("archive", concat(lit(f"{folder}/"), "archive"))


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records listed in ``index_df``, which may be filtered or repartitioned first.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload. Revisit records have no
    payload, so the original payload's size and digest are read from their headers. A gzip member
    that fails its checksum raises an error.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _fetch_records(batches), _RECORD_SCHEMA, lambda record: len(record[-1])
        )

    return map_batches(
        index_df.select("archive", "offset", "length"), fetch_partition, _RECORD_SCHEMA
    )


def _write_stream(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_text_chunks(batches, "payload")
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    n_records = 0
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    with new_file(path) as file:
        for page in chain([first_page], pages):
            file.write(compressor.compress(build_page_record(**page, date=date)))
            n_records += 1
        file.write(compressor.flush())
    yield from rows_to_batches([(path, n_records)], _FILE_SCHEMA)


def _normalise_archive(
    path: str, folder: str, level: int
) -> tuple[str, str, int, str | None]:
    stem = (
        posixpath.basename(path).removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    target = f"{folder}/{name}"
    offset = 0
    n_records = 0
    error = None
    # The archive is closed first, so an index never appears without it.
    with open_file(path) as file, new_file(target + INDEX_SUFFIX) as index, new_file(
        target
    ) as out:
        stream = io.BufferedReader(file, _BUFFER_BYTES)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for record in stream_records(stream):
                length = out.write(_to_gzip_member(record, level))
                index.write(_index_line(name, offset, length, record))
                offset, n_records = offset + length, n_records + 1
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return path, target, n_records, error


def _to_gzip_member(record: Record, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    return b"".join([*map(compressor.compress, record.parts), compressor.flush()])


def _index_line(archive: str, offset: int, length: int, record: Record) -> bytes:
    entry = {
        "archive": archive,
        "offset": offset,
        "length": length,
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        # Buffer reads so that adjacent records do not each need a separate request.
        with io.BufferedReader(open_file(archive), _BUFFER_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                yield _parse_record(
                    zlib.decompress(file.read(entry["length"]), _GZIP_WINDOW)
                )


def _parse_record(content: bytes) -> tuple:
    fields, parts = next(stream_records(io.BytesIO(content)))
    _, *block_chunks, _ = parts
    http_headers, payload = split_payload(fields, b"".join(block_chunks))
    if fields.get("warc-type") == REVISIT:
        size = parse_int(http_headers.get("content-length"))
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size, digest = len(payload), base32_sha1(payload)
    return (
        parse_int(fields.get(PAGE_FIELD.lower())),
        fields.get("warc-target-uri"),
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        parse_int(fields.get(REFERRED_PAGE_FIELD.lower())),
        size,
        digest,
        payload,
    )
