"""Check response and message parsing against Python's JSON parser, since Spark's is lenient and ours must be strict.

All documents are generated and corrupted randomly, using a fixed seed.
"""

import json
import random

from tests import samples
from tests.samples import COIN, at, make_df, collect_sorted
from tickloom import schemas
from tickloom.feed import wire
from tickloom.feed.responses import validate_responses

DOCUMENT_COUNT = 3_000
EDGE_CASE_VALUES = [
    None,
    True,
    "",
    "12",
    "NaN",
    12,
    12.0,
    -1.5e-7,
    2**70,
    [],
    [1, {"id": "x"}],
    {},
    {"id": "x", "a": [{}]},
]
NUMBER_FIELDS = ["current_price", "market_cap", "total_volume", "high_24h", "low_24h"]
MALFORMED_SUFFIXES = [
    *"]},x",
    ",1",
    ',"x":1',
    ',"complete":true',
    ',"complete":true}',
    "],[",
    "},{",
]
MALFORMED = object()


def random_coins(rng: random.Random) -> object:
    """Generate a coin array with missing, extra, mistyped and reordered fields, or occasionally an edge-case value."""

    def random_coin() -> object:
        overrides = {
            field: rng.choice(EDGE_CASE_VALUES)
            for field in rng.sample([*NUMBER_FIELDS, "ID", "data"], 2)
        }
        fields = rng.sample(list((COIN | overrides).items()), 7)
        return dict(fields) if rng.random() < 0.9 else rng.choice(EDGE_CASE_VALUES)

    return (
        [random_coin() for _ in range(rng.randrange(4))]
        if rng.random() < 0.9
        else rng.choice(EDGE_CASE_VALUES)
    )


def written(document: object, rng: random.Random) -> str:
    """Serialize to JSON, sometimes truncating the text, dropping one delimiter or appending trailing content."""
    text = json.dumps(document, indent=rng.choice([None, 1]))
    drop_index = rng.choice(
        [index for index, character in enumerate(text) if character in '{}[]:,"'] or [0]
    )
    suffix = "".join(
        rng.choices(
            [*MALFORMED_SUFFIXES, f",{text}", f',"content":{text}'],
            k=rng.choice([1, 1, 2, 3]),
        )
    )
    corrupted = [
        text[: rng.randrange(len(text))],
        text[:drop_index] + text[drop_index + 1 :],
        text + suffix,
    ]
    return rng.choice(corrupted) if rng.random() < 0.4 else text


def try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return MALFORMED


def typed(coin: dict | None) -> dict | None:
    """Return the expected parsed values of the eight coin fields."""
    if coin is None:
        return None
    numbers = {
        name: float(coin[name])
        for name in NUMBER_FIELDS
        if type(coin.get(name)) in (int, float)
    }
    market_cap = coin.get("market_cap")
    numbers["market_cap"] = (
        market_cap if type(market_cap) is int and market_cap < 2**63 else None
    )
    return {
        name: (numbers if name in NUMBER_FIELDS else coin).get(name) for name in COIN
    }


def expected_body_result(body: str) -> tuple[str, list | None]:
    coins = try_parse_json(body)
    if coins is MALFORMED:
        return "not_json", None
    if not isinstance(coins, list):
        return "not_array", None
    if not all(isinstance(coin, dict) for coin in coins):
        return "bad_element", None
    return "accepted", [typed(coin) for coin in coins]


def expected_message_result(value: str) -> tuple[str, list | None]:
    envelope = try_parse_json(value)
    if not isinstance(envelope, dict):
        return "not_envelope", None
    coins = envelope.get("data")
    if not isinstance(coins, list) or not all(
        isinstance(coin, dict | None) for coin in coins
    ):
        return "bad_data", None
    return "accepted" if coins else "empty", [typed(coin) for coin in coins]


def test_response_parsing_matches_strict_parser(spark):
    rng = random.Random(0)
    bodies = [written(random_coins(rng), rng) for _ in range(DOCUMENT_COUNT)]
    responses = make_df(
        spark,
        schemas.RESPONSE_SCHEMA,
        [(index, 1, at(0), 200, body) for index, body in enumerate(bodies)],
    )
    actual = collect_sorted(
        validate_responses(responses), "response_id", "verdict", "coins"
    )
    assert [
        (body, row)
        for body, row in zip(bodies, actual, strict=True)
        if row[1:] != expected_body_result(body)
    ] == []


def test_message_parsing_matches_strict_parser(spark):
    rng = random.Random(1)

    def random_envelope() -> object:
        fields = [
            ("timestamp", "n/a"),
            ("data", random_coins(rng)),
            ("other", rng.choice(EDGE_CASE_VALUES)),
        ]
        envelope = dict(rng.sample(fields, len(fields)))
        return (
            envelope
            if rng.random() < 0.9
            else rng.choice([[envelope], *EDGE_CASE_VALUES])
        )

    values = [written(random_envelope(), rng) for _ in range(DOCUMENT_COUNT)]
    parsed_df = wire.parse_messages(
        samples.messages(spark, [value.encode() for value in values])
    )
    actual = collect_sorted(parsed_df, "msg_offset", "verdict", "data")
    assert [
        (text, row)
        for text, row in zip(values, actual, strict=True)
        if row[1:] != expected_message_result(text)
    ] == []


def test_message_truncated_at_any_byte_yields_no_ticks(spark):
    payload = samples.envelope(
        [samples.WIDE_COIN | {"market_cap": 1.5}, None, dict.fromkeys(COIN), COIN]
    )
    parsed_df = wire.parse_messages(
        samples.messages(spark, [payload[:length] for length in range(len(payload))])
    )
    assert collect_sorted(parsed_df.select("verdict", "data").distinct()) == [
        ("not_envelope", None)
    ]
