"""Shared expressions and CTEs for the DuckDB reference queries.

The queries favor clarity over scalability, using whole-series windows and plain joins to validate the Spark plans
with an independent implementation. They reference dataset tables by name.
"""

_DATE_AND_TIME = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, yielding null for invalid input."""
    return rf"""CASE
        WHEN {expr} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({expr}, '{_DATE_AND_TIME}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{_DATE_AND_TIME}(Z|[+-]\d\d(:?\d\d)?)')
            THEN {to_utc_sql(f"try_cast({expr} AS TIMESTAMPTZ)")}
    END"""


def to_utc_sql(expr: str) -> str:
    """Return SQL that converts a TIMESTAMPTZ to a naive UTC timestamp, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def round_half_up_sql(expr: str, scale: int) -> str:
    """Return SQL that rounds a double half away from zero, using its shortest decimal form, not its binary value."""
    return f"coalesce(round(try_cast(({expr})::VARCHAR AS DECIMAL(38, 20)), {scale})::DOUBLE, {expr})"


def change(price: str, base_price: str) -> str:
    """Return SQL for the percent change from ``base_price``, rounded to two decimal places."""
    return round_half_up_sql(
        f"({price} - {base_price}) / nullif({base_price}, 0) * 100", 2
    )


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, treating near-zero floating-point error as 0."""
    return f"if(abs(corr({x}, {y})) < 1e-12, 0, corr({x}, {y}))"


def extract_coin_fields_sql(coin: str) -> str:
    """Return SQL that extracts the eight coin schema fields from a JSON object, yielding null on type mismatches."""

    def extract_number(name: str, json_types: str, sql_type: str) -> str:
        return f"CASE WHEN json_type({coin}, '$.{name}') IN ({json_types}) THEN try_cast({coin} ->> '{name}' AS {sql_type}) END"

    integer_types = "'BIGINT', 'UBIGINT'"
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    return f"""{coin} ->> 'id' AS id, {coin} ->> 'symbol' AS symbol,
        {extract_number("current_price", numeric_types, "DOUBLE")} AS current_price,
        {extract_number("market_cap", integer_types, "BIGINT")} AS market_cap,
        {extract_number("total_volume", numeric_types, "DOUBLE")} AS total_volume,
        {extract_number("high_24h", numeric_types, "DOUBLE")} AS high_24h,
        {extract_number("low_24h", numeric_types, "DOUBLE")} AS low_24h,
        {coin} ->> 'last_updated' AS last_updated"""


def readable(source: str, name: str = "readable") -> str:
    """Build the CTE ``name``, which parses the timestamps in ``source`` and drops rows that fail to parse."""
    return f"""{name} AS (
    SELECT * FROM (SELECT * REPLACE ({parse_timestamp_sql("timestamp")} AS timestamp) FROM {source}) WHERE timestamp IS NOT NULL
)"""


def measured(
    source: str = "seen",
    within: str = "",
    name: str = "measured",
    ties: str = ", symbol NULLS FIRST",
) -> str:
    """Build a CTE that adds the per-series row number, tick count and five metrics to ``source``."""
    return f"""{name} AS (
    SELECT *,
        count(*) OVER (PARTITION BY {within} id) AS tick_count,
        {change("price", "lag(price, 2) OVER series")} AS change_1min,
        {change("price", "lag(price, 10) OVER series")} AS change_5min,
        avg(price) OVER (series ROWS 4 PRECEDING) AS sma,
        avg(price) OVER (series ROWS 2 PRECEDING) AS ema,
        list_stddev_samp(list(price) OVER (series ROWS 4 PRECEDING)) AS volatility
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {within} id ORDER BY timestamp, price NULLS FIRST{ties}) AS seq
        FROM {source}
    )
    WINDOW series AS (PARTITION BY {within} id ORDER BY seq)
)"""


def boards(
    source: str = "(FROM measured WHERE seq = tick_count)",
    within: str = "",
    by: str = "change_5min",
) -> str:
    """Build the leaderboard CTE, which selects the top five gainers and losers from ``source``."""
    return f"""boards AS (
    SELECT *, (row_number() OVER (
        PARTITION BY {within} board ORDER BY if(board = 'gainers', -{by}, {by}), id NULLS FIRST
    ))::INT AS rank
    FROM (SELECT *, unnest(['gainers', 'losers']) AS board FROM {source} WHERE {by} IS NOT NULL)
    QUALIFY rank <= 5
)"""


METRICS = "change_1min, change_5min, sma, ema, volatility"
IS_PRICED = "id IS NOT NULL AND price > 0 AND isfinite(price)"

READABLE_CTE = readable("ticks")

_POINTS_BASE_CTES = f"""priced AS (SELECT * FROM readable WHERE {IS_PRICED}),
points AS (SELECT id, timestamp, max(price) AS price FROM priced GROUP BY ALL)"""

POINTS_CTES = f"{READABLE_CTE},\n{_POINTS_BASE_CTES}"

CLOSES_CTES = f"""{POINTS_CTES},
closes AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY minute_start) AS seq
    FROM (
        SELECT id, date_trunc('minute', timestamp) AS minute_start, arg_max(price, timestamp) AS close
        FROM points GROUP BY ALL
    )
)"""

RETURNS_CTES = f"""{CLOSES_CTES},
returns AS (
    SELECT now.id, now.minute_start, now.close, now.close / before.close AS ratio, ln(ratio) AS ret
    FROM closes AS now
    JOIN closes AS before ON before.id = now.id AND before.minute_start = now.minute_start - INTERVAL 1 MINUTE
)"""

WATCHLIST_ENTRIES_CTE = """entries AS (
    SELECT DISTINCT poller_id, trim(entry, ' ') AS id
    FROM (SELECT poller_id, unnest(string_split(ids, ',')) AS entry FROM watchlists)
    WHERE trim(entry, ' ') <> ''
)"""

RESPONSES_CTES = f"""judged AS (
    SELECT * REPLACE ({to_utc_sql("fetched_at")} AS fetched_at), CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN NOT list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'bad_element'
        ELSE 'accepted'
    END AS verdict
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM api_responses)
),
polls AS (
    SELECT response_id, poller_id, fetched_at, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS timestamp,
        json_extract(document, '$[*]') AS coins
    FROM judged WHERE verdict = 'accepted'
),
quotes AS (
    SELECT *, {extract_coin_fields_sql("coin")}
    FROM (SELECT * EXCLUDE (coins), unnest(coins) AS coin, generate_subscripts(coins, 1)::INT AS position FROM polls)
)"""

MESSAGES_CTES = f"""opened AS (
    SELECT * REPLACE ({to_utc_sql("broker_time")} AS broker_time), CASE
        WHEN value IS NULL THEN 'no_value'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_envelope'
        WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'bad_data'
        WHEN NOT list_has_all(['OBJECT', 'NULL'], json_type(document, '$.data[*]')) THEN 'bad_data'
        WHEN json_array_length(document, '$.data') = 0 THEN 'empty'
        ELSE 'accepted'
    END AS verdict
    FROM (SELECT *, try(decode(value)) AS text, if(json_valid(text), text, NULL)::JSON AS document FROM topic_messages)
),
envelopes AS (
    SELECT broker_time, document ->> 'timestamp' AS timestamp, json_extract(document, '$.data[*]') AS coins
    FROM opened WHERE verdict IN ('empty', 'accepted')
),
sent AS (
    SELECT * RENAME (current_price AS price)
    FROM (SELECT broker_time, timestamp, {extract_coin_fields_sql("coin")} FROM (SELECT *, unnest(coins) AS coin FROM envelopes))
)"""

MESSAGE_POINTS_CTES = f"{MESSAGES_CTES},\n{readable('sent')},\n{_POINTS_BASE_CTES}"
