"""Explicit schemas. Schema inference is avoided because codes such as ``0100023`` must remain strings."""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("code", "datetime", *OHLCV_COLUMNS)
PAYLOAD_ARRAYS = ("timestamp", *OHLCV_COLUMNS)

OHLCV_FIELDS = "open double, high double, low double, close double, volume double"
BARS = f"code string, datetime timestamp_ntz, {OHLCV_FIELDS}"
TEXT_BARS = f"code string, datetime string, {OHLCV_FIELDS}"
LEGACY_BARS = f"legacy_id bigint, host_zone string, {TEXT_BARS}"

PAYLOAD_FIELDS = (
    "timestamp array<bigint>, open array<double>, high array<double>, "
    "low array<double>, close array<double>, volume array<double>"
)
PAYLOAD = f"struct<{PAYLOAD_FIELDS}>"
RESPONSES = f"response_id bigint, symbol string, fetched_at timestamp_ntz, payload {PAYLOAD}, error string"
RESPONSE_LINES = "line_id bigint, fetched_at timestamp_ntz, raw_line string"

WORKBOOK_ARCHIVE = "workbook_id bigint, file_path string, file_bytes binary"
LISTING = "row_id bigint, edition date, code string, issuer string, market string, sector string, industry string"
SKIP_LISTS = "list_id bigint, list_name string, words array<string>"

TICKS = "code string, ts timestamp_ntz, seq bigint, price double, qty double, received_at timestamp_ntz"
DAY_CANDLES = f"code string, trade_date date, {OHLCV_FIELDS}, trades bigint"
CHART_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, code string, horizon_days int"
)
TRADING_DAYS = "trade_date date, opens_at timestamp_ntz, closes_at timestamp_ntz"
