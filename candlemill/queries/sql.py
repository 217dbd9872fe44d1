"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from candlemill.schemas import PAYLOAD_ARRAYS, OHLCV_COLUMNS

OHLCV = ", ".join(OHLCV_COLUMNS)
OHLCV_NAN_TO_NULL = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in OHLCV_COLUMNS
)
LOAD_PERIOD = "BETWEEN DATE '2022-03-14' AND DATE '2025-03-14'"

ELIGIBLE = "(market IS NULL OR NOT (contains(market, 'ETF・ETN') OR contains(market, 'PRO Market')))"
UNIVERSE = f"""(
    SELECT code, code || '.T' AS symbol FROM listing
    WHERE edition = (SELECT max(edition) FROM listing) AND code IS NOT NULL AND {ELIGIBLE})"""
EDITION_ENTRIES = """(
    SELECT * FROM listing WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, code ORDER BY row_id DESC) = 1)"""
LATEST_ENTRIES = """(
    SELECT * FROM listing WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY edition DESC, row_id DESC) = 1)"""

IS_VALID_PAYLOAD = (
    " AND ".join(
        f"len(payload.{name}) = len(payload.timestamp)" for name in OHLCV_COLUMNS
    )
    + " AND len(list_filter(payload.timestamp, lambda t: t IS NULL)) = 0"
)
QUALIFY_LATEST_RESPONSE = "QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1"
LATEST_RESPONSES = f"(SELECT * FROM responses {QUALIFY_LATEST_RESPONSE})"

IS_VALID_TICK = "code IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0"
VALID_TICKS = f"(SELECT code, ts, seq, price, qty FROM ticks WHERE {IS_VALID_TICK})"
DISTINCT_TICKS = f"(SELECT DISTINCT * FROM {VALID_TICKS})"
OHLCV_AGGREGATES = """first(price ORDER BY ts, seq, price) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, seq, price) AS close, sum(qty) AS volume"""

CODE_DATE_WINDOW = "PARTITION BY code ORDER BY trade_date"
CLOSES = """(
    SELECT code, datetime::DATE AS trade_date, first(close ORDER BY datetime, close) AS close
    FROM stocks WHERE isfinite(close) AND close > 0 GROUP BY 1, 2)"""
RATIOS = (
    f"(SELECT *, close / lag(close) OVER ({CODE_DATE_WINDOW}) AS ratio FROM {CLOSES})"
)
RETURNS = f"(SELECT code, trade_date, ratio - 1 AS r FROM {RATIOS} WHERE abs(ratio - 1) <= 0.25)"


def local_time(epoch_ms: str, zone: str = "Asia/Tokyo") -> str:
    return f"timezone('{zone}', timezone('UTC', make_timestamp({epoch_ms} * 1000)))"


def to_trading_time(timestamp: str) -> str:
    """Build an expression that maps ``timestamp`` to continuous trading time by removing the midday break."""
    return f"greatest(least({timestamp}, {timestamp}::DATE + TIME '11:30:00'), {timestamp} - INTERVAL 1 HOUR)"


def unnest_bars(responses: str) -> str:
    """Build a subquery that unnests the valid payloads in ``responses`` into one row per bar."""
    unnest_exprs = ", ".join(
        f'unnest(payload.{name}) AS "{name}"' for name in PAYLOAD_ARRAYS
    )
    return f"""(
        SELECT * EXCLUDE ({OHLCV}), {local_time('"timestamp"')} AS datetime, {OHLCV_NAN_TO_NULL}
        FROM (SELECT * EXCLUDE (payload), generate_subscripts(payload.timestamp, 1)::INT AS position, {unnest_exprs}
              FROM {responses} WHERE {IS_VALID_PAYLOAD}))"""


def with_code(responses: str) -> str:
    """Build a subquery that filters ``responses`` to symbols with the exchange suffix and adds a ``code`` column."""
    return f"(SELECT *, left(symbol, length(symbol) - 2) AS code FROM {responses} WHERE ends_with(symbol, '.T'))"


def trend_value_at(target_date: str) -> str:
    """Build an aggregate expression that evaluates the linear trend of ``close`` at ``target_date``."""
    x = "(datetime::DATE - DATE '2025-01-01')"
    slope = f"CASE WHEN min({x}) < max({x}) THEN regr_slope(close, {x}) ELSE 0 END"
    return f"avg(close) + {slope} * (({target_date}) - DATE '2025-01-01' - avg({x}))"


LOADED_BARS = f"""(
    SELECT code, datetime, {OHLCV} FROM {UNIVERSE} JOIN {unnest_bars(LATEST_RESPONSES)} USING (symbol)
    WHERE datetime::DATE {LOAD_PERIOD})"""

JSON_OBJECTS = """(
    SELECT *, line ->> '$.symbol' AS symbol, coalesce(json_type(line, '$.error'), 'NULL') AS error_type
    FROM (SELECT line_id, fetched_at, CASE WHEN json_valid(raw_line) THEN raw_line END::JSON AS line
          FROM response_lines)
    WHERE json_type(line, '$.symbol') = 'VARCHAR')"""
_PAYLOAD_JSON_PATHS = ", ".join(f"'$.payload.{name}'" for name in PAYLOAD_ARRAYS)
_OHLCV_ARRAYS = ", ".join(
    f"{name}: arrays[{index}]::DOUBLE[]"
    for index, name in enumerate(OHLCV_COLUMNS, start=2)
)
JSON_RESPONSES = rf"""(
    SELECT line_id, fetched_at, symbol, error_type, CASE
        WHEN regexp_full_match(arrays[1], '\[[-0-9,]*\]')
            AND regexp_full_match(array_to_string(arrays, ''), '(\[(null|[-+0-9.eE,])*\]){{6}}')
        THEN {{'timestamp': arrays[1]::BIGINT[], {_OHLCV_ARRAYS}}} END AS payload
    FROM (SELECT *, json_extract(line, [{_PAYLOAD_JSON_PATHS}]) AS arrays FROM {JSON_OBJECTS}))"""
QUALIFY_LATEST_LINE = """QUALIFY row_number() OVER (
    PARTITION BY code, datetime::DATE ORDER BY fetched_at DESC, line_id DESC, datetime DESC, position DESC) = 1"""
