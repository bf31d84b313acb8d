"""Tests for versioned tables and the maintenance jobs that write them."""

import json
import math
import random
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows
from tests.samples import at, envelope, make_df, collect_sorted, series, stamp, ticks
from tickloom import schemas
from tickloom.jobs import backfill, curation, maintenance
from tickloom.jobs.restatement import MetricHistory
from tickloom.market.metrics import MetricsConfig
from tickloom.market.ticks import to_point_series, get_price_points, get_recent_prices
from tickloom.operators.series import Series
from tickloom.operators.skew import MIN_HOT_ROWS_SETTING
from tickloom.operators.tasks import ROWS_PER_TASK_SETTING
from tickloom.sources import versioned
from tickloom.sources.outputs import replace_table
from tickloom.sources.tick_table import TickTable
from tickloom.sources.versioned import VersionedTable

DAY = 86_400


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), key=["id", "time"], time="time")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "id string, time timestamp, value bigint", values
    )


def test_upserts_and_deletes_keep_latest_row_per_key(table, rows):
    table.write(rows(("a", at(0), 1), (None, None, 1), ("b", at(DAY), 1)))
    table.write(
        rows((None, None, 2)), removed=rows(("a", at(0)), (None, None)).drop("value")
    )
    assert collect_sorted(table.read()) == [(None, None, 2), ("b", at(DAY), 1)]
    table.insert_new(rows(("a", at(0), 3), ("b", at(DAY), 3), (None, None, 3)))
    assert collect_sorted(table.read()) == [
        (None, None, 2),
        ("a", at(0), 3),
        ("b", at(DAY), 1),
    ]


def test_version_replay_is_idempotent(table, rows):
    for version in (0, 1, 1):
        table.at(version).accumulate(
            rows(("a", at(0), 5)), F.sum("value").alias("value")
        )
    assert collect_sorted(table.read(), "value") == [(10,)]
    with pytest.raises(ValueError, match="past version 0"):
        table.at(0).write(rows())


def test_failed_write_is_not_committed(table, rows):
    table.write(rows(("a", at(0), 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            rows(("a", at(0), 2)).withColumn(
                "value", F.raise_error(F.lit("made-up failure")).cast("long")
            )
        )
    assert collect_sorted(table.read(), "value") == [(1,)]
    assert table.next_version() == 1


def test_commit_compaction_preserves_rows_and_reduces_directories(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 2)
    for version in range(7):
        deleted_keys = rows(("gone", at(0))).drop("value") if version == 5 else None
        table.write(
            rows(
                ("a", at(0), version),
                ("gone" if version == 0 else str(version), at(0), 0),
            ),
            deleted_keys,
        )
    assert collect_sorted(table.read(), "id", "value") == [
        *((str(version), 0) for version in range(1, 7)),
        ("a", 6),
    ]

    active_dirs = {
        str(Path(file.removeprefix("file:")).parents[1])
        for file in table.read().inputFiles()
    }
    assert len(active_dirs) == 3
    assert active_dirs.isdisjoint(table.superseded())
    assert len(active_dirs) + len(table.superseded()) == len(
        list(Path(table.path).glob("commit=*"))
    )


def test_row_count_is_tracked_across_compactions_and_empty_writes(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 2)
    counted_table = replace(table, counted=True)
    row_counts = []
    for coins in ("", "", "ab", "bc", "c", ""):
        counted_table.write(rows(*((coin, at(0), 1) for coin in coins)))
        row_counts.append(counted_table.row_count())
    assert row_counts == [0, 0, 2, 3, 4, 4]
    counted_table.replace(rows(("a", at(0), 1)))
    assert counted_table.row_count() == 1


def test_write_supports_manifest_without_row_counts(table, rows, monkeypatch):
    def write_without_counts(spark, path: str, text: str) -> None:
        write_text(
            spark,
            path,
            json.dumps(
                {
                    name: json.loads(text)[name]
                    for name in ("schema", "written", "folders")
                }
            ),
        )

    write_text = versioned.files.write_text
    with monkeypatch.context() as patch:
        patch.setattr(versioned.files, "write_text", write_without_counts)
        table.write(rows(("a", at(0), 1), ("b", at(0), 1)))
    replace(table, counted=True).write(rows(("a", at(0), 2)))
    assert collect_sorted(table.read(), "id", "value") == [("a", 2), ("b", 1)]


def test_lookup_prunes_unrelated_date_partitions(table, rows):
    table.write(rows(("a", at(0), 1), ("a", at(DAY), 2)))
    (pruned_file,) = Path(table.path).glob("commit=*/day=2025-03-06/*.parquet")
    pruned_file.write_bytes(b"corrupted for the test")
    assert collect_sorted(table.lookup(rows(("a", at(0), None)))) == [("a", at(0), 1)]


def test_read_shuffles_only_partitions_written_by_multiple_versions(
    table, rows, capsys
):
    table.write(rows(("a", at(0), 1), ("a", at(DAY), 1), (None, None, 1)))
    table.write(rows(("a", at(DAY), 2), ("a", at(2 * DAY), 2)))
    assert collect_sorted(table.read()) == [
        (None, None, 1),
        ("a", at(0), 1),
        ("a", at(DAY), 2),
        ("a", at(2 * DAY), 2),
    ]
    table.read().explain("formatted")
    shuffled_filter, unshuffled_filter = re.findall(
        "PartitionFilters: .*", capsys.readouterr().out
    )
    assert "NOT" in shuffled_filter and "NOT" not in unshuffled_filter
    assert re.findall(r"2025-\d\d-\d\d", unshuffled_filter) == [
        "2025-03-05",
        "2025-03-07",
    ]


def test_lookup_spanning_many_hours_finds_all_matches_and_prunes_other_rows(
    table, rows
):
    stored_rows = [("a", at(1_800 * half_hour), 1) for half_hour in range(400)]
    table.write(rows(*stored_rows, (None, None, 1)))
    lookup_rows = [*stored_rows[:100:4], *stored_rows[300::4]]
    assert collect_sorted(table.lookup(rows(*lookup_rows))) == lookup_rows
    time_filter = table.touched_by(rows(*lookup_rows), "time")
    assert table.read(lambda df: df.where(time_filter)).count() < len(stored_rows) / 2


def test_lookback_on_compacted_table_prunes_earlier_partitions(spark, tmp_path):
    ticks_df = ticks(
        spark,
        series("alpha", [1.0, 2.0, 3.0], start=-30),
        series("alpha", [1.0], start=-2 * DAY),
    )
    maintenance.compact(ticks_df, str(tmp_path))
    (pruned_file,) = tmp_path.glob("ticks/tick_date=2025-03-04/*.parquet")
    pruned_file.write_bytes(b"corrupted for the test")
    recent_df = TickTable(f"{tmp_path}/ticks").read(spark, since=at(1))
    assert collect_sorted(
        get_recent_prices(recent_df, at(421)), "timestamp", "price"
    ) == [(at(30), 3.0)]


def test_repeated_compaction_does_not_duplicate_rows_for_any_reader(spark, tmp_path):
    int96_session = spark.newSession()
    int96_session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    ticks_df = ticks(
        int96_session,
        series("alpha", [1.0, 2.0, 3.0], step=DAY / 2),
        [("n/a", "alpha")] * 2,
    ).repartition(3)
    maintenance.compact(ticks_df, str(tmp_path))
    assert maintenance.compact(ticks_df, str(tmp_path)).ticks.columns == list(
        schemas.TICK_COLUMNS
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/ticks"), "timestamp") == [
        (at(0),),
        (at(DAY / 2),),
        (at(DAY),),
    ]
    assert pq.read_table(tmp_path / "quarantine")["timestamp"].to_pylist() == [
        "n/a",
        "n/a",
    ]
    data_files = sorted(tmp_path.glob("ticks/**/*.parquet"))
    assert [file.parent.name for file in data_files] == [
        "tick_date=2025-03-05",
        "tick_date=2025-03-06",
    ]
    assert pq.read_metadata(data_files[0]).row_group(0).column(0).statistics.has_min_max


def test_retention_downsampling_is_idempotent(spark, tmp_path):
    ticks_df = ticks(
        spark,
        series("alpha", [1.0, 2.0, 3.0, 4.0], step=1_800),
        series("alpha", [4.0], start=5_400),
    )
    downsampled_df = maintenance.apply_retention(ticks_df, at(3_600), str(tmp_path))
    assert collect_sorted(downsampled_df, "price", "stands_for") == [
        (2.0, 2),
        (3.0, 1),
        (4.0, 1),
        (4.0, 1),
    ]
    expected = downsampled_df.toArrow()
    assert_same_rows(
        maintenance.apply_retention(downsampled_df, at(3_600), str(tmp_path)), expected
    )
    assert pq.read_table(tmp_path / "ticks").num_rows == 4


def test_failed_replace_leaves_table_unchanged(rows, tmp_path):
    table = replace_table(rows(("a", at(0), 1)), str(tmp_path), "table")
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(
            table.select(
                F.raise_error(F.lit("made-up failure")).cast("long").alias("value")
            ),
            str(tmp_path),
            "table",
        )
    assert collect_sorted(table) == [("a", at(0), 1)]


def test_curation_assigns_first_matching_verdict(spark, tmp_path):
    ticks_df = ticks(
        spark,
        series("alpha", [10.0, 10.0, 12.0, 10.0, 10.0, 12.5]),
        series("ALPHA ", [9.0], start=120),
        series(
            "alpha",
            [10.0, 10.0],
            start=420,
            step=1,
            last_updated="2025-03-05T00:00:00.999Z",
        ),
        [
            ("n/a", None, None, 0.0),
            (stamp(0), " ", None, 0.0),
            (stamp(0), "alpha", None, 0.0),
        ],
    )
    for _ in range(2):
        tables = curation.curate(ticks_df, str(tmp_path))
    rejected_counts = dict.fromkeys(
        ["bad_time", "no_id", "bad_price", "untimely", "spike", "repeat"], 1
    )
    assert tables.counts == {"kept": 6, **rejected_counts}
    assert collect_sorted(
        tables.quarantine.where("price > 0"), "verdict", "id", "timestamp"
    ) == [
        ("repeat", "ALPHA ", stamp(120)),
        ("spike", "alpha", stamp(150)),
        ("untimely", "alpha", stamp(421)),
    ]
    assert (
        get_recent_prices(
            TickTable(f"{tmp_path}/ticks").read(spark, since=at(0)), at(420)
        ).count()
        == 6
    )


@pytest.mark.parametrize(
    "min_hot_rows", [100_000, 4], ids=["whole series", "series in blocks"]
)
def test_curation_excludes_invalid_ticks_and_spikes_from_comparisons(
    spark, tmp_path, session_settings, min_hot_rows
):
    session_settings({MIN_HOT_ROWS_SETTING: str(min_hot_rows)})
    # Synthetic ticks: each valid price is surrounded by invalid ones, and one timestamp's highest price is a spike.
    ticks_df = ticks(
        spark,
        series("alpha", [10.0] * 12),
        series("alpha", [10.5, 10.5, 99.0, 1.0], start=150, step=0),
        series(" Alpha", [500.0] * 36, step=10, last_updated=stamp(-DAY)),
        series("alpha", [0.0, None, -1.0, math.nan, math.inf, 0.0] * 2),
        series("copied", [7.0] * 80, step=0),
        series(None, [0.0, None, 1.0, 9.0] * 20),
        [("n/a", "alpha", None, 500.0), (None,)] * 2,
    )
    tables = curation.curate(ticks_df, str(tmp_path))
    rejected_counts = {
        "bad_time": 4,
        "no_id": 80,
        "bad_price": 12,
        "untimely": 36,
        "spike": 2,
        "repeat": 81,
    }
    assert tables.counts == {"kept": 13, **rejected_counts}
    assert (
        dict(collect_sorted(tables.quarantine.groupBy("verdict").count()))
        == rejected_counts
    )
    assert collect_sorted(
        tables.ticks.where("price != 10"), "id", "timestamp", "price"
    ) == [
        ("alpha", at(150), 10.5),
        ("copied", at(0), 7.0),
    ]


def test_curation_handles_empty_input(spark, tmp_path):
    tables = curation.curate(ticks(spark), str(tmp_path))
    assert (tables.counts, tables.ticks.count(), tables.quarantine.count()) == (
        {},
        0,
        0,
    )


def test_price_upsert_is_idempotent(spark, tmp_path):
    ticks_df = ticks(
        spark,
        series("changed", [1.0]),
        series("erased", [1.0]),
        series("filled", [None]),
    )
    prices = {"changed": 0.5, "erased": None, "filled": 2.0, "new": 3.0}
    coins = [{"id": coin, "current_price": price} for coin, price in prices.items()]
    table = maintenance.price_table(spark, str(tmp_path))
    for _ in range(2):
        maintenance.load_prices(table, ticks_df)
        maintenance.upsert_prices(
            table, samples.messages(spark, [envelope(coins, stamp(0))])
        )
        assert collect_sorted(table.read(), "id", "price", "action") == [
            ("changed", 0.5, "updated"),
            ("erased", 1.0, "kept"),
            ("filled", 2.0, "updated"),
            ("new", 3.0, "inserted"),
        ]


@pytest.mark.parametrize("rows_per_task", [250_000, 4])
def test_upsert_handles_nulls_and_duplicates_at_any_task_size(
    spark, tmp_path, session_settings, rows_per_task
):
    session_settings({ROWS_PER_TASK_SETTING: str(rows_per_task)})
    # Synthetic ticks and messages, some deliberately malformed.
    invalid_ticks = [(stamp(0), None, None, 1.0), ("n/a", "copied", None, 9.0), (None,)]
    ticks_df = ticks(
        spark,
        series("copied", [1.0, None, 2.0] * 9, step=0),
        series("unpriced", [None]),
        invalid_ticks,
    )
    coins = [
        None,
        {"current_price": 5.0},
        {"id": "copied", "current_price": 2.0},
        {"id": "unpriced"},
        {"id": ""},
    ]
    table = maintenance.price_table(spark, str(tmp_path))
    maintenance.load_prices(table, ticks_df)
    for payloads in (
        [envelope(coins, stamp(0)), envelope(coins, None), b"{", None] * 2,
        [],
    ):
        maintenance.upsert_prices(table, samples.messages(spark, payloads))
        assert collect_sorted(table.read(), "id", "price", "action") == [
            ("", None, "inserted"),
            ("copied", 2.0, "kept"),
            ("unpriced", None, "kept"),
        ]


def test_incremental_and_repeated_cycle_loads_match_single_load(spark, tmp_path):
    ticks_df = ticks(
        spark,
        series("alpha", range(100, 127)),
        series(None, [1.0, 2.0], start=400, step=0),
    )
    cycles = make_df(spark, schemas.CYCLE_RUN_SCHEMA, [(1, at(420)), (2, at(780))])
    for cycle_id in (1, 2, 1):
        table = backfill.load_cycles_idempotently(
            ticks_df, cycles.where(F.col("cycle_id") == cycle_id), f"{tmp_path}/steps"
        )
    assert_same_rows(
        table.read(),
        backfill.load_cycles_idempotently(ticks_df, cycles, f"{tmp_path}/once").read(),
    )
    assert table.read().count() == 28


def test_late_point_restates_dependent_rows_across_time_gaps(spark, tmp_path):
    sparse_df = ticks(
        spark,
        series("alpha", [100.0 + index**2 for index in range(40)], step=5 * 3_600),
    )
    late_df = ticks(
        spark, series("alpha", [1.0], start=100 * 3_600 + 1), series("alpha", [50.0])
    )
    history = MetricHistory(spark, str(tmp_path))
    history.update(get_price_points(sparse_df))

    written_df = history.update(get_price_points(late_df))
    assert collect_sorted(written_df.groupBy("status").count()) == [
        ("new", 1),
        ("restated", 10),
    ]
    recomputed_df = MetricsConfig().over(
        to_point_series(get_price_points(sparse_df.union(late_df)))
    )
    assert_same_rows(history.read().drop("status"), recomputed_df)
    assert history.update(get_price_points(late_df)).count() == 0


def test_out_of_order_points_restate_only_changed_rows(spark, tmp_path):
    # Synthetic ticks: late arrivals, duplicates and upward price revisions, in blocks of one to hundreds of points.
    rng = random.Random(1)
    history = MetricHistory(spark, str(tmp_path))
    invalid_ticks = [
        *series(None, [1.0]),
        *series("dense", [None, 0.0, math.nan]),
        ("n/a", "dense", None, 9.0),
    ]

    def make_random_ticks(count: int, **steps: int) -> list[dict]:
        times = [
            (coin, step * rng.randrange(900))
            for coin, step in steps.items()
            for _ in range(count)
        ]
        return [
            tick
            for coin, time in times
            for tick in series(coin, [rng.choice([2.0, 2.0, 3.0, 5.0])], time)
        ]

    batches = [
        make_random_ticks(600, dense=60, middling=1_500, sparse=20_000)
        + series("edge", [1.0] * 720, step=60),
        make_random_ticks(12, dense=60, middling=1_500, sparse=20_000, newcomer=60)
        + series("edge", [2.0], start=21_599),
        series("dense", [4.0] * 15, start=DAY)
        + series("newcomer", [4.0], start=-DAY)
        + series("single", [4.0] * 2),
    ]
    seen_ticks, previous_rows = [], {}
    for batch in batches:
        seen_ticks += batch
        written_df = history.update(
            get_price_points(ticks(spark, batch, batch, invalid_ticks))
        )
        recomputed_df = MetricsConfig().over(
            to_point_series(get_price_points(ticks(spark, seen_ticks)))
        )
        current_rows = {row[:2]: row for row in collect_sorted(recomputed_df)}
        changed_rows = {
            key: row
            for key, row in current_rows.items()
            if row != previous_rows.get(key)
        }
        expected = [
            (*row, "restated" if key in previous_rows else "new")
            for key, row in changed_rows.items()
        ]
        assert collect_sorted(written_df, *recomputed_df.columns, "status") == expected
        previous_rows = current_rows
    assert history.update(get_price_points(ticks(spark, invalid_ticks))).count() == 0
    assert collect_sorted(history.read(), *recomputed_df.columns) == list(
        current_rows.values()
    )


def test_late_point_recomputes_only_neighbouring_rows(spark, tmp_path, monkeypatch):
    history = MetricHistory(spark, str(tmp_path))
    row_counts = []
    with_neighbours = Series.with_neighbours
    history.update(get_price_points(ticks(spark, series("alpha", range(100, 700)))))

    def spy_with_neighbours(points: Series, *args, **kwargs):
        row_counts.append(points.rows.count())
        return with_neighbours(points, *args, **kwargs)

    monkeypatch.setattr(Series, "with_neighbours", spy_with_neighbours)
    assert (
        history.update(
            get_price_points(ticks(spark, series("alpha", [1.0], start=601)))
        ).count()
        == 11
    )
    assert 0 < sum(row_counts) < 50


def test_initial_history_load_reads_input_once_without_caching(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ticks_df = ticks(spark, series("alpha", range(100, 150), step=3_600))
    monkeypatch.setattr(
        type(ticks_df),
        "persist",
        lambda df: pytest.fail("The whole history was cached"),
    )
    written_df = MetricHistory(spark, str(tmp_path)).update(
        get_price_points(ticks_df.mapInArrow(count_rows, ticks_df.schema))
    )
    assert written_df.count() == rows_read.value == 50


def test_tick_table_reads_unpartitioned_directory(spark, tmp_path):
    ticks_df = ticks(spark, series("alpha", [1.0, 2.0]))
    ticks_df.write.parquet(f"{tmp_path}/flat")
    assert_same_rows(TickTable(f"{tmp_path}/flat").read(spark, since=at(0)), ticks_df)
