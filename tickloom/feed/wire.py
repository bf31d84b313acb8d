"""The wire format: one UTF-8 JSON envelope ``{"timestamp": text, "data": [coin, ...]}`` per poll.

All transformations except ``ticks_to_envelopes`` are row-wise, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tickloom.functions.documents import encode_json, with_parsed_json
from tickloom.operators.series import Series
from tickloom.operators.skew import apply_per_series
from tickloom.schemas import COIN_SCHEMA, COIN_FIELDS, COIN_FIELD_TO_TICK_COLUMN

PAGE_SIZE = 20
PRICE_FIELDS = ("id", "current_price")
DROPPED_VERDICTS = ("no_value", "not_envelope", "bad_data")


def coin_array_type(fields: Sequence[str] = COIN_FIELDS) -> ArrayType:
    """Return the schema of a coin array. Requesting fewer ``fields`` speeds up parsing."""
    return ArrayType(StructType([COIN_SCHEMA[name] for name in fields]))


def encode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Serialize each row's ``timestamp`` and ``data`` into a message ``value``."""
    return envelopes.select(encode_json(F.struct("timestamp", "data")).alias("value"))


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = COIN_FIELDS
) -> DataFrame:
    """Add the envelope's ``timestamp`` string and ``data``, plus a ``verdict``. Never drops or fails on a message.

    The verdict is the first match among ``no_value``, ``not_envelope`` (anything but one well-formed UTF-8 JSON
    object), ``bad_data`` (``data`` is not an array of objects and nulls), ``empty`` and ``accepted``. ``data`` is null
    for the first three. A mistyped coin field becomes null and does not invalidate the message.
    """
    schema = StructType(
        [
            StructField("timestamp", StringType()),
            StructField("data", coin_array_type(fields)),
        ]
    )
    parsed = with_parsed_json(
        messages, F.try_validate_utf8(F.col("value").cast("string")), schema
    )
    verdict = (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("content").isNull(), "not_envelope")
        .when(F.col("content.data").isNull(), "bad_data")
        .when(F.array_size("content.data") == 0, "empty")
        .otherwise("accepted")
    )
    return parsed.select(*messages.columns, "content.*", verdict.alias("verdict"))


def read_envelopes(
    messages: DataFrame, fields: Sequence[str] = COIN_FIELDS
) -> DataFrame:
    """Return messages containing a valid (possibly empty) envelope, with its ``timestamp`` and ``data``."""
    return (
        parse_messages(messages, fields)
        .where(F.col("data").isNotNull())
        .drop("value", "verdict")
    )


def extract_ticks(
    messages: DataFrame, fields: Sequence[str] = COIN_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one tick per coin in each envelope, retaining the message columns listed in ``keep``."""
    return flatten_envelopes(read_envelopes(messages, fields), keep)


def flatten_envelopes(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``data`` into one tick per element. A null element yields a tick with only a timestamp."""
    return envelopes.select(*keep, "timestamp", F.inline("data")).withColumnsRenamed(
        COIN_FIELD_TO_TICK_COLUMN
    )


def explode_message_coins(
    messages: DataFrame, fields: Sequence[str] = COIN_FIELDS
) -> DataFrame:
    """Return one row per coin with its position. An empty envelope yields one row with null coin fields."""
    coins = read_envelopes(messages, fields).select(
        "timestamp",
        F.array_size("data").alias("coin_count"),
        F.posexplode_outer("data").alias("index", "coin"),
    )
    return coins.select(
        "timestamp", "coin_count", (F.col("index") + 1).alias("position"), "coin.*"
    )


def audit_messages(messages: DataFrame) -> DataFrame:
    """Add each message's verdict, size in bytes, and the number of ticks that ingestion extracts from it."""
    return parse_messages(messages, ["id"]).select(
        *messages.columns,
        "verdict",
        F.coalesce(F.array_size("data"), F.lit(0)).alias("record_count"),
        F.octet_length("value").alias("byte_count"),
    )


def poll_signature(timestamp: Column, ids: Column) -> Column:
    """Hash a poll's timestamp string and coin ids into a join key for matching a response to its messages."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(timestamp.alias("stamp"), ids.alias("ids"))), 256)
    ).alias("signature")


def market_cap_order(market_cap: Column, *tiebreakers: Column) -> list[Column]:
    """Return ascending sort keys that order by descending market cap, then ascending ``tiebreakers``, nulls last."""
    market_cap_desc = F.bitwise_not(market_cap)
    return [
        key
        for value in (market_cap_desc, *tiebreakers)
        for key in (value.isNull(), value)
    ]


def ticks_to_envelopes(ticks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Group ticks by timestamp string into envelopes of up to ``page_size`` coins, ordered by descending market cap.

    Any number of ticks can share a timestamp (such as ``n/a``), so rows are numbered in blocks and collected per page.
    """
    sort_exprs = market_cap_order(F.col("market_cap"), F.col("id"), F.col("price"))
    sort_keys = {f"_key_{index}": key for index, key in enumerate(sort_exprs)}
    tiebreakers = [
        name
        for name in ticks.columns
        if name not in ("timestamp", "market_cap", "id", "price")
    ]
    coin = F.struct(
        *(
            F.col(column).alias(field)
            for field, column in COIN_FIELD_TO_TICK_COLUMN.items()
        )
    ).alias("coin")

    def paginate(series: Series) -> DataFrame:
        pages = series.numbered().groupBy(
            "timestamp", F.floor((F.col("place") - 1) / page_size)
        )
        return pages.agg(
            F.sort_array(F.collect_list(F.struct("place", coin)))["coin"].alias("data")
        )

    envelopes = apply_per_series(
        ticks.withColumns(sort_keys),
        ["timestamp"],
        [*sort_keys, *tiebreakers],
        paginate,
    )
    return envelopes.select("timestamp", "data")
