"""Read and write result tables in a relational database over JDBC."""

import math
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType

from sproutline.session import is_local

# Prefix of the session settings for the connection ``url`` and any additional JDBC options, such
# as ``user``, ``password`` and the JDBC ``driver`` class.
SETTINGS_PREFIX = "spark.sproutline.jdbc."

_MAX_CONNECTIONS = 8

# Derby does not support NaN or infinity, so use the most extreme finite doubles as sentinels.
_DERBY_SENTINELS = [
    (math.nan, sys.float_info.max),
    (math.inf, math.nextafter(sys.float_info.max, 0)),
    (-math.inf, -sys.float_info.max),
]


@dataclass(frozen=True)
class Database:
    """JDBC client with transactional appends and overwrites.

    Spark's JDBC writer commits per task, so a task retried after its commit writes duplicates, and
    an overwrite leaves the table empty until the job ends. To avoid this, tasks write to a staging
    table, and the deduplicated rows are inserted into the target in a single transaction.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session, or ``None`` if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        return cls(spark, url, options) if url else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database for local runs and tests."""
        if not is_local(spark):
            raise RuntimeError(
                f"Executors need a database on a server: set {SETTINGS_PREFIX}url"
            )
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def read(self, table: str) -> DataFrame:
        """Read an entire table into a DataFrame."""
        # Prevent timezone-naive timestamps from being shifted by the host or session time zone.
        properties = {"preferTimestampNTZ": "true", **self.properties}
        df = self.spark.read.jdbc(self.url, table, properties=properties)
        return self._swap_doubles(
            df, ((sentinel, value) for value, sentinel in _DERBY_SENTINELS)
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if needed."""
        self._write(df, table, replace=False)

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's rows, creating it if needed. ``df`` may read from the same table."""
        self._write(df, table, replace=True)

    def _write(self, df: DataFrame, table: str, replace: bool) -> None:
        df = self._swap_doubles(df, _DERBY_SENTINELS)
        properties = {"numPartitions": str(_MAX_CONNECTIONS), **self.properties}
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        # Number identical rows to distinguish source duplicates from those caused by task retries.
        row_num = row_number().over(
            Window.partitionBy(*df.columns).orderBy(*df.columns)
        )
        columns = ", ".join(map(self._dialect().quoteIdentifier, df.columns))

        df.limit(0).write.jdbc(self.url, table, "ignore", properties)
        numbered_df = df.withColumn("copy_no", row_num)
        numbered_df.limit(0).write.jdbc(
            self.url, staging_table, "errorifexists", properties
        )
        try:
            numbered_df.write.jdbc(self.url, staging_table, "append", properties)
            with self._transaction() as statement:
                if replace:
                    statement.executeUpdate(f"DELETE FROM {table}")
                statement.executeUpdate(
                    f"INSERT INTO {table} ({columns}) "
                    f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
                )
                statement.executeUpdate(f"DROP TABLE {staging_table}")
        except Exception:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
            raise

    def _swap_doubles(
        self, df: DataFrame, replacements: Iterable[tuple[float, float]]
    ) -> DataFrame:
        if not self.url.startswith("jdbc:derby:"):
            return df
        double_columns = [
            f.name for f in df.schema if isinstance(f.dataType, DoubleType)
        ]
        return df.replace(dict(replacements), subset=double_columns)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Open a transaction via Spark's connection factory to reuse its drivers and credentials."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "_"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
