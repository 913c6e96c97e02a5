"""Cluster utilities used by all jobs: shared storage, size-checked broadcasts and concurrency."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import RDD, SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_folder_lock = threading.Lock()
_shipping_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not (configured_dir or sc.getCheckpointDir() or sc.master.startswith("local")):
        raise RuntimeError(f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage")
    with _folder_lock:
        # Spark writes an application's checkpoints to a subfolder of the configured folder.
        active_dir = (sc.getCheckpointDir() or "").rpartition("/")[0]
        if not active_dir or (
            configured_dir and active_dir not in glob_paths(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskmill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for ``job`` in the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any file system that Spark can read."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's top-level entry names. A missing folder is empty; a file lists itself."""
    fs, path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of every file under ``folder``, keyed by relative path."""
    fs, path = _get_fs_and_path(spark, folder)
    listing, sizes = fs.listFiles(path, True), {}
    root = fs.makeQualified(path).toString()
    while listing.hasNext():
        status = listing.next()
        sizes[status.getPath().toString().removeprefix(f"{root}/")] = status.getLen()
    return sizes


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not already exist."""
    (fs, path), (_, target_path) = _get_fs_and_path(spark, location), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(path, target_path):
        raise OSError(f"Cannot rename {location} to {target}")


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared folder so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def stage(table: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that later reads of a wide table can be pruned.

    The staging folder is deleted when the application exits.
    """
    spark = table.sparkSession
    get_shared_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    table.write.parquet(folder, partitionBy=partition_by)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(table.schema).parquet(folder)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder accessible to all executors and delete it on exit."""
    get_shared_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/scratch-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def discard_checkpoint(spark: SparkSession, rows: RDD | None) -> None:
    """Delete an RDD's checkpoint files. Call only once nothing depends on the RDD."""
    if rows is not None and (folder := rows.getCheckpointFile()):
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def fits_broadcast() -> Column:
    """Return an aggregate that checks a table's size in JSON bytes against the broadcast limit."""
    return expr(
        f"zeroifnull(sum(octet_length(to_json(struct(*))))) <= {BROADCAST_LIMIT_BYTES}"
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast."""
    return table.agg(fits_broadcast()).first()[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` is small enough; otherwise fall back to a shuffle join.

    The size check evaluates the table, so it should be materialized or cheap to recompute.
    """
    return broadcast(table) if is_broadcastable(table) else table


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that tasks can import it on executors where it is not installed.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    package = Path(__file__).parent
    with _shipping_lock:
        if sc in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        get_shared_folder(spark)
        archive_path = f"{sc.getCheckpointDir()}/{package.name}-{uuid.uuid4().hex}.zip"
        fs, path = _get_fs_and_path(spark, archive_path)
        with closing(fs.create(path)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_contexts.add(sc)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order.

    Steps with many short stages leave most of the cluster idle when run sequentially.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
