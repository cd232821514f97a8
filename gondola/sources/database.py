"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gondola.session import is_local_mode

URL_SETTING = "spark.gondola.jdbc.url"

_EMBEDDED_URL = "jdbc:derby:memory:gondola;create=true"
_ROWS_PER_BATCH = 10_000
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits the number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``URL_SETTING``, falling back to embedded Derby in local mode."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(_EMBEDDED_URL)

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Recreate the table with typed columns and insert all rows in parallel batches.

        A task that fails just after committing is retried and inserts duplicates, so the row count is
        verified in the database and the write is retried on a mismatch.
        """
        writer = df.write.options(
            batchsize=_ROWS_PER_BATCH, numPartitions=self.connections
        )
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            (actual_count,) = self.query(
                df.sparkSession, f"SELECT COUNT(*) written FROM {table}"
            ).first()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}."
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self.properties)
            .load()
        )

    def read_table(
        self, spark: SparkSession, table: str, id_column: str = "id"
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column. Filters are pushed down."""
        quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(id_column)
        min_id, max_id = self.query(
            spark,
            f"SELECT MIN({quoted_column}) lo, MAX({quoted_column}) hi FROM {table}",
        ).first()
        partition_args = id_column, min_id or 0, (max_id or 0) + 1, self.connections
        reader = spark.read.option("fetchsize", _ROWS_PER_BATCH)
        return reader.jdbc(
            self.url, table, *partition_args, properties=dict(self.properties)
        )
