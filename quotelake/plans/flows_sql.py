"""Reference SQL (DuckDB dialect) for the whole flows and the streaming refreshes.

The flows feed the model layers from another source than the raw table; each statement
first states that source as a raw table (``raw_src``) and then reuses the model-layer
definitions of ``models_sql`` over it.
"""

from quotelake.plans.models_sql import BRONZE_CTE, CANDLE_COLS, SILVER_QUOTES

_GOLD_CANDLE_BODY = (
    f"SELECT {CANDLE_COLS} FROM ranked_candles WHERE rn <= 12"
    " ORDER BY symbol ASC NULLS LAST, candle_time ASC NULLS LAST"
)
_GOLD_TREE_BODY = "SELECT * FROM spread WHERE symbol IS NOT NULL AND avg_price IS NOT NULL ORDER BY symbol"


def _over_raw(raw_sql: str, body: str) -> str:
    cte = BRONZE_CTE.replace("FROM raw_quotes", "FROM raw_src")
    return f"WITH raw_src AS ({raw_sql}),\n{cte}\n{body}"


def _price(key: str) -> str:
    x = f"TRY_CAST(json_extract_string(response, '$.{key}') AS DOUBLE)"
    return f"CASE WHEN isfinite({x}) THEN {x} END"


# Published quotes, one per (ticker, second): the latest poll replaces earlier ones.
_PUBLISHED_RAW = f"""
SELECT json_object('ticker', ticker, 'current_price', current_price, 'high_price', high_price,
                   'low_price', low_price, 'open_price', open_price,
                   'previous_close_price', previous_close_price, 'timestamp', ts) AS data,
       ticker || '/' || ticker || '_' || CAST(ts AS VARCHAR) || '.json' AS source_key,
       polled_at AS loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY polled_at DESC, poll_id DESC) AS rn
  FROM (
    SELECT poll_id, ticker, polled_at, {_price('c')} AS current_price, {_price('h')} AS high_price,
      {_price('l')} AS low_price, {_price('o')} AS open_price, {_price('pc')} AS previous_close_price,
      epoch_us(polled_at) // 1000000 AS ts
    FROM quote_polls
    WHERE json_valid(response) AND json_type(response) = 'OBJECT' AND len(json_keys(response)) > 0
      AND ticker IN (SELECT symbol FROM watchlist)
  )
) WHERE rn = 1
"""

# Lake objects that load: a .json key and a body that is a JSON object without bare NaN.
_LAKE_RAW = r"""
SELECT body AS data, object_key AS source_key, last_modified AS loaded_at
FROM lake_objects
WHERE suffix(object_key, '.json') AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')
"""

QUOTES_END_TO_END = _over_raw(_PUBLISHED_RAW, _GOLD_CANDLE_BODY)
REPLAY_LAKE_TO_GOLD = _over_raw(_LAKE_RAW, _GOLD_TREE_BODY)
INCREMENTAL_SILVER_REFRESH = SILVER_QUOTES

_BAR_START = "make_timestamp((epoch_us(market_timestamp) // 300000000) * 300000000)"
INTRADAY_CANDLES_STREAM = BRONZE_CTE.join(
    ["WITH ", f"""
SELECT symbol, {_BAR_START} AS window_start,
       {_BAR_START} + INTERVAL 5 MINUTE AS window_end,
       first(current_price ORDER BY market_timestamp, current_price) AS open,
       max(current_price) AS high, min(current_price) AS low,
       last(current_price ORDER BY market_timestamp, current_price) AS close,
       count(*) AS quotes
FROM silver WHERE market_timestamp IS NOT NULL
GROUP BY symbol, window_start, window_end
"""]
)

REFERENCE_SQL = {
    "quotes_end_to_end": QUOTES_END_TO_END,
    "replay_lake_to_gold": REPLAY_LAKE_TO_GOLD,
    "incremental_silver_refresh": INCREMENTAL_SILVER_REFRESH,
    "intraday_candles_stream": INTRADAY_CANDLES_STREAM,
}

ORDERED = {"quotes_end_to_end", "replay_lake_to_gold"}
