"""Reference SQL (DuckDB dialect) for the producer and lake-scan jobs, used by the tests.

Each constant states what one job in ``ingestion.py`` returns, over views named after
the tables. Jobs whose inputs hold text that DuckDB's JSON reader accepts but the jobs
must reject (bare NaN, repeated keys, invalid UTF-8) are checked against brute-force
Python in the tests instead.
"""

_NON_EMPTY = (
    "json_valid(response) AND json_type(response) = 'OBJECT' AND len(json_keys(response)) > 0"
)


def _price(key: str) -> str:
    x = f"TRY_CAST(json_extract_string(response, '$.{key}') AS DOUBLE)"
    return f"CASE WHEN isfinite({x}) THEN {x} END"


_NORMALIZED = (
    "SELECT poll_id, ticker, "
    f"{_price('c')} AS current_price, {_price('h')} AS high_price, {_price('l')} AS low_price, "
    f"{_price('o')} AS open_price, {_price('pc')} AS previous_close_price, "
    "epoch_us(polled_at) // 1000000 AS timestamp"
)

WATCHLIST_FILTER = (
    "SELECT poll_id, ticker, response, polled_at FROM quote_polls"
    " WHERE ticker IN (SELECT symbol FROM watchlist)"
)
DROP_EMPTY_RESPONSES = f"SELECT poll_id, ticker, response, polled_at FROM quote_polls WHERE {_NON_EMPTY}"
NORMALIZE_RESPONSE = f"{_NORMALIZED} FROM quote_polls WHERE {_NON_EMPTY}"
STAMP_POLL_TIME = "SELECT poll_id, epoch_us(polled_at) // 1000000 AS timestamp FROM quote_polls"
PUBLISH_POLLED_QUOTES = (
    f"{_NORMALIZED} FROM quote_polls"
    f" WHERE {_NON_EMPTY} AND ticker IN (SELECT symbol FROM watchlist)"
)
LAKE_SCAN = (
    "SELECT object_key, split_part(object_key, '/', 1) AS symbol, body FROM lake_objects"
    " WHERE suffix(object_key, '.json')"
)

LAKE_OBJECTS_PER_SYMBOL_DAY = """
WITH loaded AS (
    SELECT object_key, count(*) AS times FROM lake_loads
    WHERE loaded AND suffix(object_key, '.json') GROUP BY object_key
),
written AS (
    SELECT object_key, CAST(make_timestamp(epoch_us(max(last_modified))) AS DATE) AS written_day FROM lake_objects
    WHERE suffix(object_key, '.json') GROUP BY object_key
)
SELECT split_part(coalesce(w.object_key, l.object_key), '/', 1) AS symbol, w.written_day,
       count(w.object_key) AS objects_written, count(l.object_key) AS objects_loaded,
       count(*) FILTER (WHERE l.times > 1) AS objects_reloaded
FROM written w FULL JOIN loaded l ON w.object_key = l.object_key
GROUP BY ALL
"""

REFERENCE_SQL = {
    "watchlist_filter": WATCHLIST_FILTER,
    "drop_empty_responses": DROP_EMPTY_RESPONSES,
    "normalize_response": NORMALIZE_RESPONSE,
    "stamp_poll_time": STAMP_POLL_TIME,
    "publish_polled_quotes": PUBLISH_POLLED_QUOTES,
    "lake_scan": LAKE_SCAN,
    "lake_objects_per_symbol_day": LAKE_OBJECTS_PER_SYMBOL_DAY,
}
