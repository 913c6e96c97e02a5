"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import rand

from riskmill.runtime import resolve_output_folder

SETTING_PREFIX = "spark.riskmill.jdbc."

_LOAD_ATTEMPTS = 3
_PROBES_PER_CONNECTION = 200
_NO_ROW, _EVERY_ROW = "1 = 0", "1 = 1"


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` holds the credentials and any other Spark JDBC options."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """The database named by the ``spark.riskmill.jdbc.*`` settings (``url``, ``user``, ...).

        A local session without them gets a new embedded database. A cluster cannot, because an
        embedded database is visible to one process only.
        """
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" in options:
            connections = int(options.pop("connections", cls.connections))
            return cls(options.pop("url"), options, connections)
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to a database that executors can reach"
            )
        return cls.embedded(
            spark, urlparse(resolve_output_folder(spark, None, "database")).path
        )

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Return an embedded Derby database in a new local ``folder``, run in the driver JVM."""
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}.log"
        )
        return cls(f"jdbc:derby:{folder};create=true")

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Atomically replace table ``name`` with ``df``, which should already be materialized.

        Rows are loaded into a staging table, which is swapped in once complete. Losing an executor
        after it commits but before it reports success causes duplicate inserts, so the row count
        is verified and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        staging = f"{name}_staging"
        expected_count = df.count()
        writer = df.write.format("jdbc").mode("overwrite")
        writer = writer.options(numPartitions=self.connections, batchsize=10_000)
        for _ in range(_LOAD_ATTEMPTS):
            writer.save(url=self.url, dbtable=staging, **self.options)
            (loaded_count,) = self._ask(spark, f"SELECT COUNT(*) n FROM {staging}")
            if loaded_count == expected_count:
                self._swap_in(spark, staging, name)
                return
        raise RuntimeError(
            f"Table {staging} holds {loaded_count} rows instead of {expected_count}"
        )

    def read_table(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table over parallel connections, in range partitions of roughly equal size.

        ``keys_df`` holds some of the table's integer or timestamp columns and is sampled to choose
        the partition boundaries. A skewed value in the first column is split by the next column.
        The boundaries only affect load balancing: every row is always read exactly once.
        """
        spark = keys_df.sparkSession
        sample_size = self.connections * _PROBES_PER_CONNECTION
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = [dialect.quoteIdentifier(column) for column in keys_df.columns]
        sample = (
            keys_df.orderBy(rand(0))
            .limit(sample_size)
            .orderBy(*keys_df.columns)
            .collect()
        )
        step = max(-(-len(sample) // self.connections), 1)
        boundaries = dict.fromkeys(
            _sorts_before_sql(columns, row) for row in sample[step::step]
        )
        ranges = pairwise([_NO_ROW, *boundaries, _EVERY_ROW])
        predicates = [f"NOT ({lower}) AND ({upper})" for lower, upper in ranges]
        return self._reader(spark).jdbc(self.url, name, predicates=predicates)

    def _swap_in(self, spark: SparkSession, staging: str, name: str) -> None:
        """Drop the target and rename staging in one transaction, which Spark's writer cannot do."""
        # Create an empty target table if it is missing, so the first load needs no special case.
        empty_df = self._reader(spark).load(dbtable=staging).limit(0)
        empty_df.write.save(
            format="jdbc", mode="ignore", url=self.url, dbtable=name, **self.options
        )
        is_derby = self.url.startswith("jdbc:derby:")
        unqualified_name = name.rpartition(".")[2]
        rename_sql = (
            f"RENAME TABLE {staging}" if is_derby else f"ALTER TABLE {staging} RENAME"
        )
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in (
                f"DROP TABLE {name}",
                f"{rename_sql} TO {unqualified_name}",
            ):
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _ask(self, spark: SparkSession, query: str) -> Row:
        """Push ``query`` down to the database and return the first row."""
        return self._reader(spark).load(query=query).first()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return spark.read.format("jdbc").options(**{**defaults, **self.options})


def _sorts_before_sql(
    columns: Sequence[str], boundary: Sequence[int | datetime | None]
) -> str:
    """Build a null-safe SQL predicate for rows that sort before ``boundary``, with nulls first."""
    if not columns:
        return _NO_ROW
    column = columns[0]
    value = boundary[0]
    tiebreaker = _sorts_before_sql(columns[1:], boundary[1:])
    if value is None:
        return f"{column} IS NULL AND ({tiebreaker})"
    literal = (
        f"{{ts '{value.isoformat(' ')}'}}"
        if isinstance(value, datetime)
        else f"{value:d}"
    )
    return f"{column} IS NULL OR {column} < {literal} OR {column} = {literal} AND ({tiebreaker})"
