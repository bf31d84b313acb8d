"""Tests for the analytics cycle against the database and folder serving stores."""

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    at,
    fail_first_task_attempt,
    make_df,
    collect_sorted,
    series,
    ticks,
)
from tickloom import schemas
from tickloom.jobs.analytics import (
    ServingTables,
    create_leaderboards,
    create_tables,
    read_leaderboards,
    run_cycle,
)
from tickloom.sources.serving import PASSWORD_ENV_VAR, Database, FolderStore

TABLES = ServingTables()


@pytest.fixture(params=["database", "folder"])
def store(request, spark, tmp_path):
    return (
        Database.embedded(spark)
        if request.param == "database"
        else FolderStore(spark, str(tmp_path))
    )


def test_cycle_appends_metrics_and_overwrites_leaderboards_unless_lookback_is_empty(
    spark, store
):
    ticks_df = ticks(
        spark, series("alpha", range(100, 127)), series("late", [1.0], start=5_000)
    )
    expected_leaderboards = [
        ("gainers", 1, "alpha", "alpha"),
        ("losers", 1, "alpha", "alpha"),
    ]

    first_run = run_cycle(ticks_df, store, at(420), until=at(420))
    second_run = run_cycle(ticks_df, store, at(780), until=at(780))
    assert (first_run.row_count, second_run.row_count) == (15, 15)
    assert "15 metric rows" in str(second_run) and "2025-03-05 00:06:00" in str(
        second_run
    )
    duplicates_df = (
        store.read(TABLES.metrics).groupBy("timestamp").count().where("count = 2")
    )
    assert collect_sorted(duplicates_df, "timestamp") == [
        (at(360),),
        (at(390),),
        (at(420),),
    ]
    assert collect_sorted(read_leaderboards(store)) == expected_leaderboards

    assert run_cycle(ticks_df, store, at(9_000)).row_count == 0
    assert collect_sorted(read_leaderboards(store)) == expected_leaderboards

    assert run_cycle(ticks_df, store, at(5_000)).row_count == 1
    assert store.read(TABLES.metrics).count() == 31
    assert collect_sorted(read_leaderboards(store)) == []


def test_failed_database_write_leaves_all_tables_unchanged(spark):
    database = Database.embedded(spark)
    create_leaderboards(database)
    old_df, new_df = (
        make_df(spark, schemas.LEADERBOARD_SCHEMA, [(1, name, name)])
        for name in ("old", "new")
    )
    database.write(append={}, replace={TABLES.gainers: old_df, TABLES.losers: old_df})

    # Overwrites preserve the leaderboard table definitions, including the NOT NULL constraint on rank.
    null_rank_df = new_df.withColumn("rank", F.lit(None).cast("int"))
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.write(
            append={}, replace={TABLES.gainers: new_df, TABLES.losers: null_rank_df}
        )
    assert collect_sorted(read_leaderboards(database), "id") == [("old",), ("old",)]
    user_tables_df = database.read("SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert collect_sorted(user_tables_df.select(F.lower("TABLENAME"))) == [
        (TABLES.gainers,),
        (TABLES.losers,),
    ]


def test_jdbc_read_balances_rows_across_partitions(spark):
    timestamps_df = make_df(
        spark,
        "timestamp timestamp",
        [(None,), (at(10**6),), *((at(second / 2),) for second in range(240))],
    )
    database = Database.embedded(spark)
    database.write(append={"times": timestamps_df}, replace={})
    result_df = database.read("times", split_by="timestamp")
    assert collect_sorted(result_df) == collect_sorted(timestamps_df)
    assert max(
        collect_sorted(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) == (25,)


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store):
    numbers_df = make_df(spark, "number int", [(number,) for number in range(100)])
    store.write(append={"numbers": fail_first_task_attempt(numbers_df)}, replace={})
    assert collect_sorted(store.read("numbers")) == collect_sorted(numbers_df)


def test_load_is_retried_after_duplicate_commit(spark, monkeypatch):
    original_save = Database._save
    duplicated_tables = []

    def save_twice_on_first_call(database, df, table, mode):
        original_save(database, df, table, mode)
        if not duplicated_tables:
            duplicated_tables.append(table)
            original_save(database, df, table, "append")

    monkeypatch.setattr(Database, "_save", save_twice_on_first_call)
    database = Database.embedded(spark)
    database.write(
        append={"numbers": make_df(spark, "number int", [(1,), (2,)])}, replace={}
    )
    assert collect_sorted(database.read("numbers")) == [(1,), (2,)]


def test_cycle_writes_to_precreated_empty_tables(spark, store):
    create_tables(store)
    assert (
        store.read(TABLES.metrics).dtypes
        == make_df(spark, schemas.METRICS_SCHEMA, []).dtypes
    )
    run_cycle(ticks(spark, series("alpha", [1.0, None])), store, at(60))
    create_tables(store)
    assert collect_sorted(store.read(TABLES.metrics), "timestamp", "price", "sma") == [
        (at(0), 1.0, 1.0),
        (at(30), None, 1.0),
    ]


def test_password_is_read_from_environment_and_hidden_from_repr(spark, monkeypatch):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(LookupError, match=PASSWORD_ENV_VAR):
        Database.log_in(spark, "jdbc:postgresql://nowhere/prices", "analytics")

    # Dummy password for testing only.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-one")
    database = Database.log_in(spark, "jdbc:postgresql://nowhere/prices", "analytics")
    assert database.properties == {"user": "analytics", "password": "not-a-real-one"}
    assert "not-a-real-one" not in repr(database)
