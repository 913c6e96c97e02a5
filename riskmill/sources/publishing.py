"""Replace an existing output without deleting any data.

Spark's overwrite mode clears a folder before writing, so a failed job loses the last good output
and a mistyped path destroys unrelated data. Instead, the new output is staged in ``.drafts`` and
the previous one is archived in ``.superseded``. Both sit next to the output, hidden from readers.
"""

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from riskmill.runtime import exists, is_file, list_folder, qualify_path, rename

DRAFTS, SUPERSEDED = ".drafts", ".superseded"

# Top-level entries that Spark writes for a table or saved pipeline, plus their checksum files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.+|\w+=.*|_.+|metadata|stages|\..+\.crc")


def publish(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    dynamic_overwrite: bool = False,
) -> None:
    """Call ``write`` on an empty or nonexistent folder and publish the result to ``folder``.

    With ``dynamic_overwrite``, only the partitions that were written are replaced.
    Raises ``FileExistsError`` if ``folder`` contains anything other than a previous output.
    """
    folder = qualify_path(spark, folder)
    existing_entries = list_folder(spark, folder)
    if not existing_entries:
        write(folder)
        return
    if is_file(spark, folder) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, existing_entries)
    ):
        raise FileExistsError(f"{folder} holds something other than an earlier output")

    parent, _, name = folder.rpartition("/")
    version = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{parent}/{DRAFTS}/{version}"
    archive_dir = f"{parent}/{SUPERSEDED}/{version}"
    write(staging_dir)
    subpaths = (
        [f"/{entry}" for entry in list_folder(spark, staging_dir) if "=" in entry]
        if dynamic_overwrite
        else [""]
    )
    for subpath in subpaths:
        if exists(spark, folder + subpath):
            rename(spark, folder + subpath, archive_dir + subpath)
        rename(spark, staging_dir + subpath, folder + subpath)
