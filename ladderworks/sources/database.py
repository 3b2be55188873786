"""JDBC access to the summary table that analysts query."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladderworks.rules import SUMMARY_TABLE
from ladderworks.sources.metrics import observe_metrics
from ladderworks.sources.workspace import is_local, materialize

SETTINGS_PREFIX = "spark.ladderworks.jdbc."
FILES_ONLY_SETTING = "spark.ladderworks.filesOnly"

_MAX_CONNECTIONS = 8
_MAX_ATTEMPTS = 3

# SQLSTATE classes used to report a missing table: SQL standard and legacy ODBC.
_MISSING_TABLE_SQL_STATES = ("42", "S0")


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC. `options` holds `user`, `password` and any other Spark JDBC options."""

    url: str
    table: str = SUMMARY_TABLE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=dict(self.options))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents, all or nothing, and return them as read back.

        Spark's tasks commit one by one, so they fill a staging table, and one transaction then moves its rows in.
        The table itself stays, with its grants, indexes and views, and with the order, case and types that its owner
        gave the columns. Only if it is new or has other columns does the staging table take its place, which is all
        or nothing where DDL is transactional, as in PostgreSQL.
        """
        df, metrics = observe_metrics(df, count=F.count("*"))
        df = materialize(df, "database-rows")
        schema, dot, _ = self.table.rpartition(".")
        staging = f"{schema}{dot}staging_{uuid.uuid4().hex[:16]}"
        with closing(_Connection(df.sparkSession, self)) as connection:
            try:
                self._stage(connection, df, staging, metrics.get["count"])
                self._move_in(connection, staging, metrics.get["count"])
            finally:
                if connection.columns(staging):
                    connection.run(f"DROP TABLE {staging}")
        return self.read(df.sparkSession).select(*map(col, df.columns))

    def _stage(
        self,
        connection: "_Connection",
        df: DataFrame,
        staging: str,
        expected_count: int,
    ) -> None:
        """Write the staging table, retrying on a row count mismatch.

        A task lost just after committing is rerun and inserts duplicates, which the count check detects.
        """
        options = {"numPartitions": str(_MAX_CONNECTIONS), **self.options}
        for _ in range(_MAX_ATTEMPTS):
            df.write.jdbc(self.url, staging, mode="overwrite", properties=options)
            if connection.count(staging) == expected_count:
                return
        raise RuntimeError(
            f"The {expected_count} rows for {self.table} could not be staged, so it stays as it was."
        )

    def _move_in(
        self, connection: "_Connection", staging: str, expected_count: int
    ) -> None:
        target_cols = connection.columns(self.table)
        staging_cols = connection.columns(staging)
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with connection.transaction():
            if target_cols.keys() == staging_cols.keys():
                connection.run(f"DELETE FROM {self.table}")
                connection.run(
                    f"INSERT INTO {self.table} ({', '.join(map(target_cols.get, staging_cols))}) SELECT * FROM {staging}"
                )
            else:
                if target_cols:
                    connection.run(f"DROP TABLE {self.table}")
                connection.run(
                    rename_sql.format(staging, self.table.rpartition(".")[2])
                )
            if connection.count(self.table) != expected_count:
                raise RuntimeError(
                    f"Another writer got in the way, so {self.table} stays as it was."
                )


class _Connection:
    """A driver-side connection for SQL that Spark's writer cannot issue, opened with Spark's connection factory."""

    def __init__(self, spark: SparkSession, table: DatabaseTable):
        sql = spark._jvm.org.apache.spark.sql
        settings = spark._jvm.PythonUtils.toScalaMap(dict(table.options))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            table.url, table.table, settings
        )
        self._dialect = sql.jdbc.JdbcDialects.get(table.url)
        self._connection = self._dialect.createConnectionFactory(options).apply(-1)

    def run(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def count(self, table: str) -> int:
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted SQL identifiers. Return an empty dict if the table does not exist."""
        with closing(self._connection.createStatement()) as statement:
            try:
                metadata = statement.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
            except Py4JJavaError as error:
                # Do not treat a locked or unreachable table as missing.
                if not (error.java_exception.getSQLState() or "").startswith(
                    _MISSING_TABLE_SQL_STATES
                ):
                    raise
                return {}
            names = map(
                metadata.getColumnLabel, range(1, metadata.getColumnCount() + 1)
            )
            return {name.lower(): self._dialect.quoteIdentifier(name) for name in names}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)

    def close(self) -> None:
        self._connection.close()


def create_embedded_table(table: str = SUMMARY_TABLE) -> DatabaseTable:
    """Return a table in a new in-memory Derby database visible only to this process. No server is started."""
    url = f"jdbc:derby:memory:ladderworks{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown: Spark stores strings in Derby as CLOBs, which Derby cannot compare.
    return DatabaseTable(url, table, {"pushDownPredicate": "false"})


def get_configured_table(spark: SparkSession) -> DatabaseTable | None:
    """Return the table configured by `spark.ladderworks.jdbc.url`, `.table`, `.user`, etc., or None without a URL."""
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    return DatabaseTable(
        settings.pop("url"), settings.pop("table", SUMMARY_TABLE), settings
    )


def get_required_table(spark: SparkSession) -> DatabaseTable:
    """Return the configured table or, in local mode only, an embedded one, which remote executors cannot reach."""
    if table := get_configured_table(spark):
        return table
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
        )
    return create_embedded_table()


def get_optional_table(spark: SparkSession) -> DatabaseTable | None:
    """Like `get_required_table`, but return None in files-only mode. Intended for jobs that also publish files."""
    return None if is_files_only(spark) else get_required_table(spark)


def is_files_only(spark: SparkSession) -> bool:
    return spark.conf.get(FILES_ONLY_SETTING, "false").lower() == "true"
