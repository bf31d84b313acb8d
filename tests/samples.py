"""Sample data and DataFrame helpers for tests. All coins, responses and malformed payloads are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas

START = datetime(2025, 3, 5, tzinfo=UTC)

COIN = {
    "id": "alpha",
    "symbol": "alp",
    "current_price": 12.5,
    "market_cap": 9_000_000_000,
    "total_volume": 4_000_000,
    "high_24h": 13,
    "low_24h": 12,
    "last_updated": "2025-03-05T10:00:00.000Z",
}
WIDE_COIN = {
    **COIN,
    "name": "Alpha",
    "launch": {"id": "seed-sale"},
    "tags": ["new"],
    "listed": True,
}

# Each case is (HTTP status, body, expected verdict, expected coin count).
RESPONSE_CASES = {
    "wide coin": (200, json.dumps([WIDE_COIN]), "accepted", 1),
    "several lines": (200, json.dumps([COIN, COIN], indent=2) + "\n", "accepted", 2),
    "missing fields": (200, '[{"id": "alpha"}, {}]', "accepted", 2),
    "mistyped fields": (
        200,
        '[{"current_price": "1", "market_cap": 2.0, "low_24h": [{}], "id": "a"}]',
        "accepted",
        1,
    ),
    "no coins": (304, " [ ] ", "accepted", 0),
    "no status": (None, "[]", "no_response", None),
    "throttled with a good body": (429, json.dumps([COIN]), "http_error", None),
    "lowest error status": (400, None, "http_error", None),
    "null body": (200, None, "not_json", None),
    "empty body": (200, "", "not_json", None),
    "markup": (200, "<html></html>", "not_json", None),
    "cut in a coin": (200, '[{"id": "alpha"}, {"id": "be', "not_json", None),
    "cut after a coin": (200, '[{"id": "alpha"}', "not_json", None),
    "text after the array": (200, "[] oops", "not_json", None),
    "two arrays": (200, "[][]", "not_json", None),
    "a member after the array": (200, '[{"id":"a"}],"x":1', "not_json", None),
    "a member and a brace after the array": (
        200,
        '[{"id":"a"}],"complete":true}<html>',
        "not_json",
        None,
    ),
    "a second array as a member": (200, '[],"content":[{"id":"z"}]', "not_json", None),
    "a member after an object": (200, '{"a":1},"b":2', "not_json", None),
    "single quotes": (200, "[{'id': 'alpha'}]", "not_json", None),
    "lone object": (200, json.dumps(COIN), "not_array", None),
    "lone number": (200, "7", "not_array", None),
    "lone null": (200, "null", "not_array", None),
    "lone string": (200, '"[]"', "not_array", None),
    "null element": (200, '[{"id": "alpha"}, null]', "bad_element", None),
    "number element": (200, '[5, {"id": "alpha"}]', "bad_element", None),
    "empty string element": (200, '[""]', "bad_element", None),
    "array element": (200, '[[{"id": "alpha"}]]', "bad_element", None),
    "number after a mistyped field": (
        200,
        '[{"current_price": "1"}, 5]',
        "bad_element",
        None,
    ),
}


def envelope(data: object, timestamp: str | None = "2025-03-05 10:00:00") -> bytes:
    return json.dumps(
        {"timestamp": timestamp, "data": data}, ensure_ascii=False
    ).encode()


# Each case is (message value, expected verdict, expected tick count).
MESSAGE_CASES = {
    "two coins": (envelope([COIN, WIDE_COIN | {"id": "bêta"}]), "accepted", 2),
    "null element": (envelope([None, COIN]), "accepted", 2),
    "unreadable time": (envelope([COIN], "n/a"), "accepted", 1),
    "no time": (b'{"data": [{"id": "alpha"}]}', "accepted", 1),
    "time last": (
        b'{"data": [{"market_cap": 1.5}], "x": [1], "timestamp": "2025-03-05 10:00:00"}',
        "accepted",
        1,
    ),
    "no coins": (envelope([]), "empty", 0),
    "null value": (None, "no_value", 0),
    "empty value": (b"", "not_envelope", 0),
    "typed text": (b"ALP 4500", "not_envelope", 0),
    "number": (b"10000", "not_envelope", 0),
    "null": (b"null", "not_envelope", 0),
    "not UTF-8": (envelope([COIN]).replace(b"alp", b"\xff\xfe"), "not_envelope", 0),
    "cut before the last brace": (envelope([COIN])[:-1], "not_envelope", 0),
    "cut in a coin": (envelope([COIN, COIN])[:-40], "not_envelope", 0),
    "text after the envelope": (envelope([COIN]) + b"}", "not_envelope", 0),
    "a member after the envelope": (envelope([COIN]) + b',"x":1', "not_envelope", 0),
    "the envelope as a member": (b'1,"content":' + envelope([COIN]), "not_envelope", 0),
    "envelope in an array": (b"[" + envelope([COIN]) + b"]", "not_envelope", 0),
    "no data": (b'{"timestamp": "2025-03-05 10:00:00"}', "bad_data", 0),
    "data in capitals": (b'{"DATA": [{"id": "alpha"}]}', "bad_data", 0),
    "null data": (envelope(None), "bad_data", 0),
    "data is an object": (envelope(COIN), "bad_data", 0),
    "data is text": (envelope(""), "bad_data", 0),
    "number element": (envelope([COIN, 5]), "bad_data", 0),
    "array element": (envelope([[COIN]]), "bad_data", 0),
    "number after a mistyped field": (
        envelope([COIN | {"market_cap": 1.5}, 5]),
        "bad_data",
        0,
    ),
}


def at(seconds: float) -> datetime:
    """Return ``START`` offset by ``seconds``."""
    return START + timedelta(seconds=seconds)


def stamp(seconds: float) -> str:
    """Return ``at(seconds)`` as a string in the pollers' timestamp format."""
    return at(seconds).replace(tzinfo=None).isoformat(" ")


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling omitted columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def series(
    coin_id: str | None,
    prices: Iterable[float | None],
    start: float = 0,
    step: float = 30,
    **extra_fields,
) -> list[dict]:
    """Build tick records for one coin, ``step`` seconds apart."""
    return [
        {
            "timestamp": stamp(start + index * step),
            "id": coin_id,
            "symbol": coin_id,
            "price": price,
            **extra_fields,
        }
        for index, price in enumerate(prices)
    ]


def ticks(spark: SparkSession, *batches: Iterable[dict | Sequence]) -> DataFrame:
    return make_df(
        spark, schemas.TICK_SCHEMA, [row for batch in batches for row in batch]
    )


def responses(
    spark: SparkSession, bodies: Iterable[object], poller: int = 1, step: float = 30
) -> DataFrame:
    """Create a DataFrame of successful responses for one poller, ``step`` seconds apart, with IDs starting at 0."""
    rows = [
        (index, poller, at(index * step), 200, json.dumps(body))
        for index, body in enumerate(bodies)
    ]
    return make_df(spark, schemas.RESPONSE_SCHEMA, rows)


def messages(
    spark: SparkSession, values: Iterable[bytes | None], broker_time: datetime = START
) -> DataFrame:
    return make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [(0, offset, broker_time, value) for offset, value in enumerate(values)],
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so each task's first attempt fails after yielding its rows, simulating executor loss."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.coalesce(2).mapInArrow(yield_then_fail_once, df.schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
