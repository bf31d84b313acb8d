"""Write empty, corrupted and skewed copies of a dataset that still match its schemas. All anomalies are synthetic."""

import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import MESSAGE_CASES, RESPONSE_CASES
from tickloom.sources.dataset import TABLES, get_table_path

Rows = list[dict]

_LAST_MINUTE = datetime(2025, 3, 5, 23, 59, tzinfo=UTC)


def write_empty_copy(source: str, target: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(get_table_path(source, name)).empty_table(),
            get_table_path(str(target), name),
        )
    return str(target)


def write_corrupted_copy(source: str, target: Path) -> str:
    transforms = {
        "ticks": _corrupt_ticks,
        "topic_messages": _corrupt_messages,
        "api_responses": _corrupt_responses,
        "watchlists": _corrupt_watchlists,
        "cycle_runs": _corrupt_cycles,
    }
    return _write_copy(source, target, transforms)


def write_skewed_copy(source: str, target: Path) -> str:
    """Write a copy that is skewed towards one tick, one coin, one ticker, one poller and one watchlist."""
    transforms = {
        "ticks": _skew_ticks,
        "api_responses": _skew_responses,
        "watchlists": _skew_watchlists,
    }
    return _write_copy(source, target, transforms)


def _write_copy(
    source: str,
    target: Path,
    transforms: dict[str, Callable[[Rows, random.Random], Rows]],
) -> str:
    for name in TABLES:
        table = pq.read_table(get_table_path(source, name))
        rows = (
            transforms[name](table.to_pylist(), random.Random(name))
            if name in transforms
            else table.to_pylist()
        )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), get_table_path(str(target), name)
        )
    return str(target)


def _corrupt_ticks(rows: Rows, chance: random.Random) -> Rows:
    """Inject nulls in random columns, other ISO timestamp formats, conflicting prices and a heavily duplicated row."""
    for row in chance.sample(rows, len(rows) // 20):
        row[chance.choice(list(row))] = None
    for row in chance.sample(
        [row for row in rows if len(row["timestamp"] or "") == 19], len(rows) // 50
    ):
        row["timestamp"] += chance.choice([".5", ".250Z", "+00:00", "+05:30", "-0100"])
    priced_rows = [row for row in rows if row["price"] and row["id"]]
    conflicts = [
        row | {"price": row["price"] * 1.003, "symbol": "É"}
        for row in chance.sample(priced_rows, len(rows) // 50)
    ]
    null_id_rows = [row | {"id": None} for row in priced_rows[-40:]]
    hot_row = priced_rows[-1] | {"timestamp": "2025-03-05 23:58:00"}
    return [
        *rows,
        *conflicts,
        *null_id_rows,
        *chance.sample(rows, len(rows) // 20),
        *[hot_row] * (len(rows) // 20),
    ]


def _corrupt_messages(rows: Rows, chance: random.Random) -> Rows:
    """Append every malformed message case, plus retries, in a separate partition with offset gaps of varying size."""
    values = [value for value, *_ in MESSAGE_CASES.values()] + [
        row["value"] for row in chance.sample(rows, 30)
    ]
    new_rows = [
        {
            "partition_id": 99,
            "msg_offset": index**3,
            "broker_time": _LAST_MINUTE,
            "value": value,
        }
        for index, value in enumerate(values)
    ]
    return [*rows, *new_rows]


def _corrupt_responses(rows: Rows, chance: random.Random) -> Rows:
    """Append every invalid response case, all with the same timestamp, plus duplicate responses."""
    edge_case_rows = [
        rows[0] | {"status": status, "body": body}
        for status, body, *_ in RESPONSE_CASES.values()
    ]
    next_id = max(row["response_id"] for row in rows) + 1
    new_rows = [
        row | {"response_id": next_id + index}
        for index, row in enumerate([*edge_case_rows, *chance.sample(rows, 30)])
    ]
    return [*rows, *new_rows]


def _corrupt_watchlists(rows: Rows, chance: random.Random) -> Rows:
    """Append a null watchlist, a blank one, a duplicate, and the concatenation of all existing watchlists."""
    watchlists = [
        None,
        " , ,",
        rows[0]["ids"],
        ",".join(row["ids"] or "" for row in rows),
    ]
    return [
        *rows,
        *({"poller_id": -index, "ids": ids} for index, ids in enumerate(watchlists, 1)),
    ]


def _corrupt_cycles(rows: Rows, chance: random.Random) -> Rows:
    """Append cycles with tied starts, a sub-second start and one long before any tick. Ids are not in time order."""
    start_times = [
        _LAST_MINUTE,
        _LAST_MINUTE,
        _LAST_MINUTE - timedelta(milliseconds=500),
        _LAST_MINUTE - timedelta(days=99),
    ]
    return [
        *rows,
        *(
            {"cycle_id": -index, "started_at": start}
            for index, start in enumerate(start_times, 1)
        ),
    ]


def _skew_ticks(rows: Rows, chance: random.Random) -> Rows:
    hot_key = {"id": "hot-coin", "symbol": "hot"}
    shared_ticker_ids = set(sorted({row["id"] or "" for row in rows})[::3])
    for row in rows:
        row["symbol"] = "hot" if row["id"] in shared_ticker_ids else row["symbol"]
    for row in chance.sample(rows, len(rows) // 10):
        row.update(hot_key)
    return [
        *rows,
        *[rows[0] | hot_key | {"timestamp": "2025-03-05 23:55:00", "price": 3.5}]
        * (2 * len(rows) // 3),
    ]


def _skew_responses(rows: Rows, chance: random.Random) -> Rows:
    return [row | {"poller_id": 0} if chance.random() < 1 / 3 else row for row in rows]


def _skew_watchlists(rows: Rows, chance: random.Random) -> Rows:
    hot_watchlist = chance.choice([row["ids"] for row in rows if row["ids"]])
    return [
        *rows,
        *({"poller_id": -index, "ids": hot_watchlist} for index in range(1, 10)),
    ]
