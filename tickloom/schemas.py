"""The declared shape of everything that crosses a boundary of the library."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


# The eight fields of a provider's coin object that are kept, in the order they have on the wire.
COIN_SCHEMA = _build_schema(
    id=StringType(),
    symbol=StringType(),
    current_price=DoubleType(),
    market_cap=LongType(),
    total_volume=DoubleType(),
    high_24h=DoubleType(),
    low_24h=DoubleType(),
    last_updated=StringType(),
)
COIN_FIELDS = tuple(COIN_SCHEMA.names)

# A tick is a coin beside the time of its poll, with the price under a shorter name.
COIN_FIELD_TO_TICK_COLUMN = {field: field for field in COIN_FIELDS} | {
    "current_price": "price"
}
TICK_SCHEMA = _build_schema(
    timestamp=StringType(),
    **{COIN_FIELD_TO_TICK_COLUMN[field.name]: field.dataType for field in COIN_SCHEMA}
)
TICK_COLUMNS = tuple(TICK_SCHEMA.names)

RESPONSE_SCHEMA = _build_schema(
    response_id=LongType(),
    poller_id=LongType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)
MESSAGE_SCHEMA = _build_schema(
    partition_id=LongType(),
    msg_offset=LongType(),
    broker_time=TimestampType(),
    value=BinaryType(),
)
WATCHLIST_SCHEMA = _build_schema(poller_id=LongType(), ids=StringType())
CYCLE_RUN_SCHEMA = _build_schema(cycle_id=LongType(), started_at=TimestampType())

# The served tables: the metrics of every tick in a lookback, and each of the two leaderboards.
METRICS_SCHEMA = _build_schema(
    timestamp=TimestampType(),
    id=StringType(),
    symbol=StringType(),
    price=DoubleType(),
    change_1min=DoubleType(),
    change_5min=DoubleType(),
    sma=DoubleType(),
    ema=DoubleType(),
    volatility=DoubleType(),
)
LEADERBOARD_SCHEMA = StructType(
    [
        StructField("rank", IntegerType(), nullable=False),
        StructField("id", StringType()),
        StructField("symbol", StringType()),
    ]
)
