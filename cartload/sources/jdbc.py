"""JDBC access to the relational database that stores job configuration and serves job results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cartload.sources.retries import with_retries
from cartload.sources.storage import get_java_class

# Hash of the key columns. Unlike the raw keys, it is never null and always comparable; index it in production.
ROW_KEY = "row_key"


@dataclass(frozen=True)
class JdbcDatabase:
    """JDBC reader and writer. `properties` holds the user, password and any other connection properties."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_batch: int = 1000

    def read(self, query: str, split_by: str | None = None) -> DataFrame:
        """Return the result of a query, with lower-case column names.

        If `split_by` names an integer column of the result, the read is partitioned on it across several connections.
        """
        partition_options = {}
        if split_by:
            column = self._quoted(split_by)
            low, high = self.read(
                f"SELECT min({column}) AS low, max({column}) AS high FROM ({query}) whole"
            ).first()
            if low is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": low,
                    "upperBound": high,
                }
        reader = self.spark.read.format("jdbc").options(
            **self._options(), **partition_options, fetchsize=self.rows_per_batch
        )
        df = reader.option("dbtable", f"({query}) answer").load()
        return df.toDF(*(name.lower() for name in df.columns))

    def read_served(self, table: str) -> DataFrame:
        """Read a table maintained by `replace_by_key` in parallel, partitioned into equal row key ranges."""
        row_key = self._quoted(ROW_KEY)
        lower_bounds = [
            f"{0x10000 * partition // self.max_connections:04x}"
            for partition in range(self.max_connections)
        ]
        predicates = [
            f"{row_key} >= '{low}' AND {row_key} < '{high}'"
            for low, high in pairwise([*lower_bounds, "g"])
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        ).drop(ROW_KEY)

    def replace_by_key(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        delete_condition: str = "false",
    ) -> None:
        """Upsert `df` into the table by `keys`, creating the table if it does not exist.

        Executors load a staging table in batches, then one transaction replaces the matching rows. Readers never see
        a partial load, and retried tasks or calls are idempotent. A table must have only one writer at a time. Rows
        that match the SQL predicate `delete_condition` delete their key and are not inserted.
        """
        keyed_df = df.withColumn(ROW_KEY, F.sha2(F.to_json(F.struct(*keys)), 256))
        with_retries(lambda: self._load(table, keyed_df, delete_condition))

    def _load(self, table: str, keyed_df: DataFrame, delete_condition: str) -> None:
        staging = f"{table}_staging"
        row_key = self._quoted(ROW_KEY)
        columns = ", ".join(map(self._quoted, keyed_df.columns))
        self._writer(keyed_df.limit(0), table).mode("ignore").save()
        self._writer(
            keyed_df.selectExpr("*", f"int({delete_condition}) AS withdrawn"), staging
        ).mode("overwrite").save()
        # A task that is lost after committing is retried, which would stage duplicate rows.
        staged_count = (
            self.read(f"SELECT count(*) AS staged FROM {staging}").first().staged
        )
        expected_count = keyed_df.count()
        if staged_count != expected_count:
            raise PySparkRuntimeError(
                f"{staging} holds {staged_count} rows instead of {expected_count}"
            )
        with self._transaction() as statement:
            statement.executeUpdate(
                f"DELETE FROM {table} WHERE {row_key} IN (SELECT {row_key} FROM {staging})"
            )
            active_rows_query = (
                f"SELECT {columns} FROM {staging} WHERE {self._quoted('withdrawn')} = 0"
            )
            statement.executeUpdate(
                f"INSERT INTO {table} ({columns}) {active_rows_query}"
            )

    def _options(self) -> dict[str, Any]:
        return {
            **self.properties,
            "url": self.url,
            "numPartitions": self.max_connections,
        }

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            **self._options(),
            dbtable=table,
            batchsize=self.rows_per_batch,
            createTableColumnTypes=f"{ROW_KEY} CHAR(64)",
        )

    def _quoted(self, column: str) -> str:
        return (
            get_java_class(self.spark, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        properties = get_java_class(self.spark, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            get_java_class(self.spark, "java.sql.DriverManager").getConnection(
                self.url, properties
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()
