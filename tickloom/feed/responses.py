"""Validate landed provider responses and convert them to envelopes.

Coins stay nested in their response, which avoids a shuffle, supports streaming and preserves polls with no coins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feed.watchlists import parse_watchlists
from tickloom.feed.wire import PAGE_SIZE, coin_array_type, market_cap_order
from tickloom.functions.documents import is_json_array, with_parsed_json
from tickloom.functions.time import format_time
from tickloom.schemas import COIN_FIELDS

FIRST_ERROR_STATUS = 400
THROTTLED_STATUS = 429
RESPONSE_VERDICTS = (
    "no_response",
    "http_error",
    "not_json",
    "not_array",
    "bad_element",
    "accepted",
)


def is_accepted() -> Column:
    """Return whether a response was accepted by ``validate_responses``."""
    return F.col("verdict") == "accepted"


def validate_responses(
    responses: DataFrame, fields: Sequence[str] = COIN_FIELDS
) -> DataFrame:
    """Add a ``verdict`` and, for accepted responses, their ``coins`` projected to ``fields``.

    The verdict is the first match among ``no_response``, ``http_error``, ``not_json``, ``not_array``,
    ``bad_element`` (a non-object element) and ``accepted``. Missing or mistyped coin fields become null.
    """
    parsed = with_parsed_json(responses, F.col("body"), coin_array_type(fields))
    coins = F.col("content")
    verdict = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") >= FIRST_ERROR_STATUS, "http_error")
        .when(~F.col("well_formed"), "not_json")
        .when(~is_json_array(F.col("body")), "not_array")
        .when(F.forall(coins, lambda coin: coin.isNotNull()), "accepted")
        .otherwise("bad_element")
    )
    validated = parsed.withColumn("verdict", verdict)
    return validated.select(
        *responses.columns, "verdict", F.when(is_accepted(), coins).alias("coins")
    )


def accepted_polls(
    responses: DataFrame, fields: Sequence[str] = COIN_FIELDS
) -> DataFrame:
    """Return the accepted responses, with the body replaced by the parsed ``coins``."""
    return (
        validate_responses(responses, fields)
        .where(is_accepted())
        .drop("body", "verdict")
    )


def filter_by_watchlist(polls: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Filter each poll's coins to its poller's watchlist. A poller without a watchlist keeps no coins."""
    watched = F.filter("coins", lambda coin: F.array_contains("watched", coin["id"]))
    return (
        polls.join(parse_watchlists(watchlists), "poller_id", "left")
        .withColumn("coins", watched)
        .drop("watched")
    )


def select_page(
    polls: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Sort each poll's coins by descending market cap, then id, then original position, and keep one page."""

    def with_sort_keys(coin: Column, index: Column) -> Column:
        return F.struct(
            *market_cap_order(coin["market_cap"], coin["id"]), index, coin.alias("coin")
        )

    sorted_coins = F.sort_array(F.transform("coins", with_sort_keys))
    return polls.withColumn(
        "coins", F.slice(sorted_coins, (page - 1) * page_size + 1, page_size)["coin"]
    )


@dataclass(frozen=True)
class CoinSelection:
    """Selects which of a poll's coins are published. Defaults to all coins in their original order.

    ``ids`` is an allowlist for all pollers, and ``watchlists`` is a table of per-poller lists. If ``page_size`` is set,
    the remaining coins are sorted by market cap and only the given ``page`` is kept.
    """

    ids: Sequence[str] | None = None
    watchlists: DataFrame | None = None
    page_size: int | None = None
    page: int = 1

    def apply(self, polls: DataFrame) -> DataFrame:
        if self.ids is not None:
            polls = polls.withColumn(
                "coins", F.filter("coins", lambda coin: coin["id"].isin(list(self.ids)))
            )
        if self.watchlists is not None:
            polls = filter_by_watchlist(polls, self.watchlists)
        return (
            polls
            if self.page_size is None
            else select_page(polls, self.page, self.page_size)
        )


def to_envelopes(polls: DataFrame) -> DataFrame:
    """Wrap each poll's coins in an envelope with the UTC fetch time at second precision."""
    return polls.select(
        format_time("fetched_at").alias("timestamp"), F.col("coins").alias("data")
    )


def extract_watched_quotes(responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return one row per watched coin in each accepted response, with its position in the unfiltered body."""
    polls = _with_positions(
        accepted_polls(responses, ["id", "symbol", "current_price"])
    )
    quotes = filter_by_watchlist(polls, watchlists).select(
        "response_id", "poller_id", F.inline("coins")
    )
    return quotes.select(
        "response_id", "position", "poller_id", "id", "symbol", "current_price"
    )


def rank_coins_by_market_cap(
    responses: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row per coin on ``page`` of each accepted response, with its market cap rank and original position."""
    polls = select_page(
        _with_positions(accepted_polls(responses, ["id", "market_cap"])),
        page,
        page_size,
    )
    coins = polls.select("response_id", F.posexplode("coins").alias("index", "coin"))
    rank = F.col("index") + ((page - 1) * page_size + 1)
    return coins.select(
        "response_id",
        rank.alias("cap_rank"),
        "coin.position",
        "coin.id",
        "coin.market_cap",
    )


def _with_positions(polls: DataFrame) -> DataFrame:
    return polls.withColumn(
        "coins",
        F.transform("coins", lambda coin, index: coin.withField("position", index + 1)),
    )
