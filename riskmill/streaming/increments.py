"""Run a stream over all available input and write its output exactly once.

Spark may replay a micro-batch after a restart, always with the same batch ID and content. Each
micro-batch is therefore written to a folder named after its ID, which a replay replaces.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from riskmill.runtime import glob_paths
from riskmill.sources.publishing import publish

# There is no watermark, so state never expires and belongs on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()

_INCREMENT_COLUMN = "_increment"
_SUCCESS_MARKER = "/_SUCCESS"


def run_available_now(
    stream_df: DataFrame,
    folder: str,
    mode: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``process_batch`` on all input since the checkpoint in ``folder``; block until done."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _use_state_defaults(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    query.awaitTermination()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    with _settings_lock:
        unset_keys = [
            name for name in _STATE_DEFAULTS if spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                spark.conf.set(name, _STATE_DEFAULTS[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def latest(name: str) -> Column:
    """Aggregate column ``name`` to its value in each key's most recent micro-batch."""
    return max_by(name, _INCREMENT_COLUMN)


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as one Parquet folder per micro-batch; uncommitted folders are ignored.

    With a ``key``, rows are merged on read by applying ``merge`` to each column, so an upsert
    writes only the changed rows. Keyed tables also write a full snapshot every ``snapshot_every``
    micro-batches to keep reads cheap; folders older than the latest snapshot are no longer used.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: tuple[str, ...] = ()
    merge: Callable[[str], Column] = latest
    snapshot_every: int = 16

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write micro-batch ``batch_id``, which must not contain duplicate keys."""
        self._write(batch_df, batch_id, "changes")
        if self.key and (batch_id + 1) % self.snapshot_every == 0:
            if not self._parts()[0].endswith(self._name(batch_id, "snapshot")):
                self._write(self.read(), batch_id, "snapshot")

    def read(self) -> DataFrame:
        """Read the table as of the latest committed micro-batch."""
        paths = self._parts()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored_schema = StructType(list(self.schema)).add(_INCREMENT_COLUMN, "long")
        df = self.spark.read.schema(stored_schema).parquet(*paths)
        if self.key and len(paths) > 1:
            value_columns = (name for name in self.schema.names if name not in self.key)
            df = df.groupBy(*self.key).agg(
                *(self.merge(name).alias(name) for name in value_columns)
            )
        return df.select(*self.schema.names)

    def increment(self, batch_id: int) -> DataFrame:
        """Read the rows written by micro-batch ``batch_id``."""
        folder = f"{self.folder}/{self._name(batch_id, 'changes')}"
        return self.spark.read.schema(self.schema).parquet(folder)

    def _parts(self) -> list[str]:
        """Return the paths of the latest committed snapshot, if any, and later committed changes."""
        markers = glob_paths(self.spark, f"{self.folder}/*{_SUCCESS_MARKER}")
        paths = [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]
        snapshot_indices = [
            index for index, path in enumerate(paths) if path.endswith("snapshot")
        ]
        return paths[max(snapshot_indices, default=0) :]

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        versioned_df = df.withColumn(_INCREMENT_COLUMN, lit(batch_id).cast("long"))
        folder = f"{self.folder}/{self._name(batch_id, kind)}"
        publish(self.spark, folder, versioned_df.write.mode("append").parquet)

    @staticmethod
    def _name(batch_id: int, kind: str) -> str:
        return f"{batch_id:012d}-{kind}"


def upsert_aggregate(agg_df: DataFrame, folder: str, key: tuple[str, ...]) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``table``, and return that table."""
    table = IncrementalTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, key)
    run_available_now(agg_df, folder, "update", table.store)
    return table.read()
