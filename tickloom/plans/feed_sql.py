"""DuckDB reference SQL for the queries in ``feed``."""

from tickloom.plans.shared_sql import (
    WATCHLIST_ENTRIES_CTE,
    MESSAGES_CTES,
    READABLE_CTE,
    RESPONSES_CTES,
    extract_coin_fields_sql,
    readable,
    to_utc_sql,
)
from tickloom.schemas import COIN_FIELDS

PUBLISH_POLLS = f"""
WITH {RESPONSES_CTES}
SELECT polls.timestamp, len(coins)::INT AS coin_count, position, {", ".join(COIN_FIELDS)}
FROM polls LEFT JOIN quotes USING (response_id)
"""

PUBLISH_PENDING_POLLS = f"""
WITH {RESPONSES_CTES}, {MESSAGES_CTES},
heard AS (SELECT DISTINCT timestamp, to_json([coin ->> 'id' FOR coin IN coins]) AS ids FROM envelopes),
landed AS (
    SELECT response_id, timestamp, to_json([coin ->> 'id' FOR coin IN coins]) AS ids, len(coins) AS coin_count,
        min(response_id) OVER (PARTITION BY poller_id, fetched_at) AS first_id
    FROM polls
)
SELECT response_id, poller_id,
    CASE
        WHEN first_id IS NULL THEN 'rejected'
        WHEN first_id < response_id THEN 'repeat'
        WHEN heard.ids IS NOT NULL THEN 'on_topic'
        ELSE 'published'
    END AS outcome,
    if(outcome = 'published', coin_count, NULL)::INT AS record_count
FROM api_responses
LEFT JOIN landed USING (response_id)
LEFT JOIN heard ON heard.timestamp = landed.timestamp AND heard.ids = landed.ids
"""

REPUBLISH_TICKS = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY timestamp ORDER BY market_cap DESC NULLS LAST, id NULLS LAST, price NULLS LAST
    ) - 1 AS place
    FROM ticks
)
SELECT timestamp, (count(*) OVER (PARTITION BY timestamp, place // 20))::INT AS coin_count,
    (place - place // 20 * 20 + 1)::INT AS position, id, price AS current_price, market_cap
FROM numbered
"""

RESPONSE_VALIDATION = f"""
WITH {RESPONSES_CTES}
SELECT response_id, poller_id, verdict, if(verdict = 'accepted', json_array_length(document), NULL)::INT AS coin_count
FROM judged
"""

MESSAGE_QUARANTINE = f"""
WITH {MESSAGES_CTES}
SELECT partition_id, msg_offset, verdict,
    if(verdict = 'accepted', json_array_length(document, '$.data'), 0)::INT AS record_count,
    octet_length(value)::INT AS byte_count
FROM opened
"""

WATCHLIST_QUOTES = f"""
WITH {RESPONSES_CTES}, {WATCHLIST_ENTRIES_CTE}
SELECT response_id, position, poller_id, id, symbol, current_price FROM quotes JOIN entries USING (poller_id, id)
"""

MARKET_CAP_PAGE = f"""
WITH {RESPONSES_CTES}
SELECT response_id,
    (row_number() OVER (
        PARTITION BY response_id ORDER BY market_cap DESC NULLS LAST, id NULLS LAST, position
    ))::INT AS cap_rank,
    position, id, market_cap
FROM quotes QUALIFY cap_rank <= 20
"""

POLLER_OUTAGES = f"""
WITH {RESPONSES_CTES},
ordered AS (
    SELECT *, row_number() OVER poller AS place, count_if(verdict = 'accepted') OVER poller AS run,
        if(lead(verdict) OVER poller = 'accepted', lead(fetched_at) OVER poller, NULL) AS next_success
    FROM judged WINDOW poller AS (PARTITION BY poller_id ORDER BY fetched_at, response_id)
)
SELECT poller_id, arg_min(response_id, place) AS first_response_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, count(*) AS failed_polls, count(*) FILTER (status = 429) AS throttled_polls,
    max(next_success) AS recovered_at
FROM ordered WHERE verdict <> 'accepted' GROUP BY poller_id, run
"""

TOPIC_OFFSET_GAPS = f"""
SELECT partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    {to_utc_sql("lag(broker_time) OVER log")} AS time_before, {to_utc_sql("broker_time")} AS time_after
FROM topic_messages WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY missing_count > 0
"""

WATCHLIST_COVERAGE = f"""
WITH {RESPONSES_CTES}, {WATCHLIST_ENTRIES_CTE},
returned AS (
    SELECT poller_id, id, count(DISTINCT response_id) AS polls_with_coin, max(fetched_at) AS last_returned_at
    FROM quotes WHERE id IS NOT NULL GROUP BY ALL
),
totals AS (SELECT poller_id, count(*) AS all_polls FROM polls GROUP BY ALL)
SELECT poller_id, id, coalesce(all_polls, 0) AS accepted_polls, coalesce(polls_with_coin, 0) AS returned_polls,
    last_returned_at,
    CASE
        WHEN listed IS NULL THEN 'unrequested'
        WHEN returned_polls = 0 THEN 'never'
        WHEN returned_polls = accepted_polls THEN 'always'
        ELSE 'partly'
    END AS status
FROM (SELECT *, true AS listed FROM entries) FULL JOIN returned USING (poller_id, id) LEFT JOIN totals USING (poller_id)
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH {RESPONSES_CTES},
members AS (
    SELECT fetched_at, member.key AS field, arg_max(member.type, member.id) AS kind
    FROM quotes, json_each(coin) AS member GROUP BY response_id, position, fetched_at, field
)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS coin_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, field IN {COIN_FIELDS} AS kept
FROM members GROUP BY ALL
"""

CLOCK_OFFSET_AUDIT = f"""
WITH {MESSAGES_CTES}, {readable("envelopes")},
offsets AS (
    SELECT *, date_diff('second', date_trunc('second', broker_time), date_trunc('second', timestamp)) AS ahead
    FROM readable
)
SELECT date_trunc('hour', broker_time) AS broker_hour, 15 * floor((ahead + 450) / 900)::BIGINT AS offset_minutes,
    count(*) AS message_count, sum(len(coins))::BIGINT AS tick_count, min(ahead) AS min_seconds,
    max(ahead) AS max_seconds, count(*) FILTER (ahead < -420) AS too_late_count
FROM offsets GROUP BY ALL
"""

POLLER_EFFICIENCY = f"""
WITH {RESPONSES_CTES},
fetched AS (
    SELECT poller_id, count(*) AS fetches, count(DISTINCT (id, last_updated)) AS different
    FROM quotes WHERE id IS NOT NULL AND last_updated IS NOT NULL GROUP BY poller_id
)
SELECT poller_id, count(*) AS poll_count, count(*) FILTER (status = 429) AS throttled_polls,
    coalesce(fetches, 0) AS fetched_quotes, coalesce(different, 0) AS distinct_quotes,
    1 - different / fetches AS repeat_share
FROM judged LEFT JOIN fetched USING (poller_id) GROUP BY poller_id, fetches, different
"""

SHARED_POLL_PLAN = f"""
WITH {READABLE_CTE}, {WATCHLIST_ENTRIES_CTE},
coins AS (
    SELECT id, last(market_cap ORDER BY timestamp, market_cap) FILTER (market_cap > 0) AS market_cap
    FROM readable GROUP BY id
),
watched AS (
    SELECT id, market_cap, count(*) AS watcher_count, count(coins.id) > 0 AS is_quoted,
        row_number() OVER (ORDER BY count(coins.id) = 0, market_cap DESC NULLS LAST, id) - 1 AS larger_coins
    FROM entries LEFT JOIN coins USING (id) GROUP BY id, market_cap
)
SELECT larger_coins // 20 + 1 AS page, (larger_coins % 20 + 1)::INT AS position, id, market_cap, watcher_count,
    is_quoted
FROM watched
"""

TOPIC_RETRIES = f"""
WITH {MESSAGES_CTES}
SELECT partition_id, msg_offset, broker_time AS first_broker_time, max(broker_time) OVER equal AS last_broker_time,
    count(*) OVER equal AS copies, (copies - 1) * json_array_length(document, '$.data')::BIGINT AS surplus_ticks
FROM opened WHERE verdict = 'accepted' WINDOW equal AS (PARTITION BY value)
QUALIFY copies > 1 AND row_number() OVER (equal ORDER BY broker_time, partition_id, msg_offset) = 1
"""

STORED_MESSAGE_CHECK = f"""
WITH {MESSAGES_CTES},
carried AS (
    SELECT partition_id, msg_offset, document ->> 'timestamp' AS timestamp, {extract_coin_fields_sql("coin")}
    FROM (SELECT *, unnest(json_extract(document, '$.data[*]')) AS coin FROM opened WHERE verdict = 'accepted')
)
SELECT partition_id, msg_offset, count(*) AS tick_count, count(stored) AS stored_count,
    CASE stored_count WHEN 0 THEN 'new' WHEN tick_count THEN 'stored' ELSE 'partly' END AS status
FROM carried LEFT JOIN (SELECT DISTINCT to_json(row(*COLUMNS(*))) AS stored FROM ticks)
    ON stored = to_json(row(timestamp, {", ".join(COIN_FIELDS)}))
GROUP BY partition_id, msg_offset
"""
