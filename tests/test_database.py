"""Replacing a database table is all or nothing. The database lives in this process, and all faults are made up."""

from contextlib import closing, nullcontext
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from ladderworks.sources.database import _Connection, create_embedded_table


@pytest.fixture
def table(spark):
    """Yield a table with IDs 0, 1 and 2, and assert on teardown that no staging table remains."""
    table = create_embedded_table("app.figures")
    table.replace(spark.range(3))
    yield table
    with closing(_Connection(spark, table)) as connection:
        assert connection.count("SYS.SYSTABLES WHERE TABLETYPE = 'T'") == 1


def read_ids(spark, table):
    return sorted(row.id for row in table.read(spark).collect())


def execute_sql(spark, table, sql):
    with closing(_Connection(spark, table)) as connection:
        connection.run(sql)


def test_replace_preserves_dependent_views(spark, table):
    execute_sql(
        spark, table, f'CREATE VIEW large AS SELECT * FROM {table.table} WHERE "id" > 5'
    )
    table.replace(spark.range(4, 8))
    assert read_ids(spark, table) == [4, 5, 6, 7] and read_ids(
        spark, replace(table, table="large")
    ) == [6, 7]
    assert table.replace(spark.range(0)).collect() == []


def test_replace_preserves_existing_schema_and_constraints(spark):
    table = create_embedded_table("figures")
    execute_sql(
        spark, table, "CREATE TABLE figures (tier VARCHAR(12), id INT PRIMARY KEY)"
    )
    execute_sql(
        spark,
        table,
        "CREATE VIEW masters AS SELECT id FROM figures WHERE tier = 'MASTER'",
    )
    df = spark.range(2).withColumn("tier", lit("MASTER"))
    assert sorted(table.replace(df).collect()) == [(0, "MASTER"), (1, "MASTER")]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.replace(df.withColumn("id", lit(7)))
    assert sorted(replace(table, table="masters").read(spark).collect()) == [(0,), (1,)]


def test_locked_table_is_not_treated_as_missing(spark, table):
    execute_sql(
        spark,
        table,
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '1')",
    )
    with closing(_Connection(spark, table)) as locking_conn, closing(
        _Connection(spark, table)
    ) as job_conn:
        assert (
            job_conn.columns("no_such_table")
            == job_conn.columns("no_such.schema_either")
            == {}
        )
        with locking_conn.transaction(), pytest.raises(
            Py4JJavaError, match="lock could not be obtained"
        ):
            locking_conn.run(f"ALTER TABLE {table.table} ADD COLUMN note INT")
            job_conn.columns(table.table)


def test_schema_change_recreates_table(spark, table):
    assert table.replace(
        spark.range(1).withColumn("tier", lit("MASTER"))
    ).collect() == [(0, "MASTER")]


def test_task_failure_after_partial_commit_preserves_existing_rows(spark, table):
    varchar_table = replace(
        table, options={"createTableColumnTypes": "name VARCHAR(3)", "batchsize": "1"}
    )
    with pytest.raises(Py4JJavaError, match="truncation"):
        varchar_table.replace(
            spark.range(1001, numPartitions=4).withColumn(
                "name", col("id").cast("string")
            )
        )
    assert read_ids(spark, table) == [0, 1, 2]


def test_failed_insert_from_staging_rolls_back_delete(spark, table):
    execute_sql(spark, table, f'ALTER TABLE {table.table} ADD CHECK ("id" < 50)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.replace(spark.range(10, 60))
    assert read_ids(spark, table) == [0, 1, 2]


@pytest.mark.parametrize(("faults", "ids"), [(1, [7, 8]), (3, [0, 1, 2])])
def test_duplicates_from_task_retries_never_reach_target_table(
    spark, table, monkeypatch, faults, ids
):
    original_jdbc = DataFrameWriter.jdbc
    extra_modes = ["append"] * faults

    def write_twice(writer, url, name, mode, properties):
        for write_mode in [mode, extra_modes.pop()] if extra_modes else [mode]:
            original_jdbc(writer, url, name, write_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with (
        pytest.raises(RuntimeError, match="stays as it was")
        if faults == 3
        else nullcontext()
    ):
        table.replace(spark.range(7, 9))
    assert read_ids(spark, table) == ids
