"""Serving layer for analytics cycle results: a JDBC database, or Parquet tables if no database is available."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tickloom.sources.versioned import VersionedTable
from tickloom.sources.workspace import is_single_process, generate_temp_path

PASSWORD_ENV_VAR = "TICKLOOM_DATABASE_PASSWORD"

_MAX_STAGING_ATTEMPTS = 3
_JDBC_READ_PARTITIONS = 10
_DERBY_URL_PREFIX = "jdbc:derby:"

# SQLSTATE codes for a missing table or schema in PostgreSQL, Derby and most other databases.
_TABLE_NOT_FOUND_SQL_STATES = ("42P01", "42X05", "42Y07", "42S02")


class TableMetadata(NamedTuple):
    """A table's schema and row count, as reported by its store."""

    schema: StructType
    row_count: int


class Store(Protocol):
    """Named tables that an analytics cycle can append to or overwrite."""

    def write(
        self, *, append: Mapping[str, DataFrame], replace: Mapping[str, DataFrame]
    ) -> None:
        """Append to the tables in ``append`` and overwrite those in ``replace``. Missing tables are created."""

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read an existing table. Set ``split_by`` to a timestamp column to read a large table in parallel."""

    def describe(self, table: str) -> TableMetadata:
        """Return the schema and row count of an existing table."""

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""


@dataclass(frozen=True)
class Database:
    """A JDBC-backed store. ``properties`` are passed through to Spark's JDBC source.

    Executors load staging tables in parallel, then a single transaction moves all rows into the target tables. A write
    is therefore atomic across tables, preserves table definitions, and cannot duplicate rows when a task is retried.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def log_in(
        cls,
        spark: SparkSession,
        url: str,
        user: str,
        password_variable: str = PASSWORD_ENV_VAR,
        properties: Mapping[str, str] | None = None,
    ) -> "Database":
        """Create a ``Database`` with the password from an environment variable, keeping it out of settings files."""
        password = os.environ.get(password_variable)
        if not password:
            raise LookupError(
                f"Put the database password in the environment variable {password_variable}"
            )
        return cls(
            spark, url, {**(properties or {}), "user": user, "password": password}
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database, which is not visible to executors in other processes.

        Intended for tests and trial runs. It loads fastest over one connection and does not support NaN or infinity.
        """
        if not is_single_process(spark):
            raise RuntimeError("An embedded database needs a single-process session")

        # Stop Derby from writing a log file to the working directory. Errors are still raised.
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(
            spark,
            f"{_DERBY_URL_PREFIX}memory:tickloom{uuid.uuid4().hex};create=true",
            connections=1,
        )

    def write(
        self, *, append: Mapping[str, DataFrame], replace: Mapping[str, DataFrame]
    ) -> None:
        with ExitStack() as stack:
            statements = []
            for table, df in {**append, **replace}.items():
                staging_table = stack.enter_context(self._staged(df, table))
                statements += self._moves(
                    staging_table, table, df.columns, keep_older=table not in replace
                )
            self._execute(*statements)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally partitioning the read by the seconds field of ``split_by``.

        Partitioning by time range would be skewed, because a few tick timestamps are off by hours.
        """
        predicates = None
        if split_by:
            (column,) = self._quoted([split_by])
            second = (
                f"SECOND({column})"
                if self.url.startswith(_DERBY_URL_PREFIX)
                else f"EXTRACT(SECOND FROM {column})"
            )
            bounds = pairwise(range(0, 61, 60 // _JDBC_READ_PARTITIONS))
            predicates = [
                f"{column} IS NULL",
                *(f"{second} >= {low} AND {second} < {high}" for low, high in bounds),
            ]
        properties = {"fetchsize": "10000", **self._properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def describe(self, table: str) -> TableMetadata:
        # Spark marks every column it reads as nullable, so get nullability from the database metadata.
        fields = self.read(table).schema.fields
        with self._transaction() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            nullability = [
                bool(metadata.isNullable(index)) for index in range(1, len(fields) + 1)
            ]
        schema = StructType(
            [
                StructField(f.name, f.dataType, nullable)
                for f, nullable in zip(fields, nullability)
            ]
        )
        return TableMetadata(schema, self._number(f"SELECT COUNT(*) FROM {table}"))

    def create(self, table: str, schema: StructType) -> None:
        if not self._exists(table):
            self._save(_create_empty_df(self.spark, schema), table, "ignore")

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        properties = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self._properties,
        }
        df.write.jdbc(self.url, table, mode, properties)

    @contextmanager
    def _staged(self, df: DataFrame, target_table: str) -> Iterator[str]:
        """Load ``df`` into a new staging table and yield its name. The table is dropped on exit unless it was renamed.

        A task lost just after committing writes duplicates on retry, so each load is validated by its row count.
        """
        staging_table = f"{target_table}_{uuid.uuid4().hex[:12]}"
        expected_count = df.count()
        try:
            for _ in range(_MAX_STAGING_ATTEMPTS):
                self._save(df, staging_table, "overwrite")
                if (
                    self._number(f"SELECT COUNT(*) FROM {staging_table}")
                    == expected_count
                ):
                    break
            else:
                raise RuntimeError(
                    f"{staging_table} did not hold the {expected_count} rows written to it"
                )
            yield staging_table
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _moves(
        self,
        staging_table: str,
        target_table: str,
        columns: Sequence[str],
        *,
        keep_older: bool,
    ) -> list[str]:
        """Build the SQL statements that move rows from ``staging_table`` into ``target_table``."""
        if not self._exists(target_table):
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith(_DERBY_URL_PREFIX)
                else "ALTER TABLE {} RENAME TO {}"
            )
            return [rename_sql.format(staging_table, target_table.rpartition(".")[2])]
        column_list = ", ".join(self._quoted(columns))
        insert_sql = f"INSERT INTO {target_table} ({column_list}) SELECT {column_list} FROM {staging_table}"
        return (
            [insert_sql] if keep_older else [f"DELETE FROM {target_table}", insert_sql]
        )

    def _quoted(self, identifiers: Sequence[str]) -> list[str]:
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{identifier}{quote}" for identifier in identifiers]

    @cached_property
    def _properties(self) -> dict[str, str]:
        """``properties`` with ``driver`` resolved. Java's ``DriverManager`` does not see JARs added at submit time."""
        if "driver" in self.properties:
            return dict(self.properties)
        jvm = self.spark._jvm
        class_loader = jvm.org.apache.spark.util.Utils.getContextOrSparkClassLoader()
        available_drivers = jvm.java.util.ServiceLoader.load(
            class_loader.loadClass("java.sql.Driver"), class_loader
        )
        for driver in jvm.org.apache.commons.collections4.IterableUtils.toList(
            available_drivers
        ):
            if driver.acceptsURL(self.url):
                return {**self.properties, "driver": driver.getClass().getName()}
        raise LookupError(
            f"No JDBC driver for {self.url.split(':')[1]} was found; add its jar with --jars or --packages"
        )

    def _exists(self, table: str) -> bool:
        """Check whether a table exists by querying it, so the database applies its own identifier case folding.

        Errors other than a missing table or schema are re-raised.
        """
        try:
            self._number(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def _number(self, query: str) -> int:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC connection that commits on success and rolls back on error.

        A direct connection is needed because Spark's JDBC source cannot run arbitrary statements.
        """
        jvm = self.spark._jvm
        settings = dict(self._properties)
        registry = jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        driver = settings.pop("driver")
        registry.register(driver)
        properties = jvm.java.util.Properties()
        properties.putAll(settings)
        with closing(registry.get(driver).connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@dataclass(frozen=True)
class FolderStore:
    """A store backed by Parquet tables in one folder. Writes are atomic per table, but not across tables."""

    spark: SparkSession
    path: str

    def write(
        self, *, append: Mapping[str, DataFrame], replace: Mapping[str, DataFrame]
    ) -> None:
        for table, df in append.items():
            self._table(table).write(df)
        for table, df in replace.items():
            self._table(table).replace(df)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        return self._table(table).read()

    def describe(self, table: str) -> TableMetadata:
        """Return the row count and the schema the table was created with, since Parquet enforces no constraints."""
        return TableMetadata(
            self._table(table).first_schema(), self.read(table).count()
        )

    def create(self, table: str, schema: StructType) -> None:
        if not self._table(table).exists():
            self._table(table).write(_create_empty_df(self.spark, schema))

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}")


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store for trial runs: an embedded database in a single-process session, else a shared folder."""
    return (
        Database.embedded(spark)
        if is_single_process(spark)
        else FolderStore(spark, generate_temp_path(spark, "store"))
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
