"""Strict parsing of provider responses landed as JSON Lines.

By default, ``from_json`` accepts single quotes, ignores trailing content and coerces numbers to
strings. All three are rejected here so that a corrupt line is not mistaken for a valid response.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from candlemill import schemas
from candlemill.functions.columns import with_pushdown_barrier
from candlemill.functions.payloads import is_valid_payload, payload_defect

_ENVELOPE_SCHEMA = "symbol variant, error variant"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and add the ``symbol``, ``payload``, ``error`` and ``reason`` columns.

    ``reason`` is null for a valid line and otherwise ``not_an_object``, ``wrong_types`` (in the
    payload), ``no_symbol``, a payload validation error, or ``error_not_text``.
    """
    response = _parse_object(
        "raw_line", f"{_ENVELOPE_SCHEMA}, payload {schemas.PAYLOAD}"
    )
    symbol = _variant_as_string("answer.symbol")
    error = _variant_as_string("answer.error")
    parse_error = when(
        _parse_object("raw_line", _ENVELOPE_SCHEMA).isNull(), "not_an_object"
    ).otherwise("wrong_types")
    reason = coalesce(
        when(isnull("answer"), parse_error),
        when(symbol.isNull(), "no_symbol"),
        payload_defect("answer.payload"),
        when(
            ~schema_of_variant("answer.error").isin("STRING", "VOID"), "error_not_text"
        ),
    )
    return lines.withColumn("answer", with_pushdown_barrier(response)).select(
        *lines.columns,
        symbol.alias("symbol"),
        "answer.payload",
        error.alias("error"),
        reason.alias("reason"),
    )


def filter_lines_with_bars(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have a symbol and a valid payload, regardless of their other fields."""
    return parsed.filter(isnotnull("symbol") & is_valid_payload()).select(
        "line_id", "fetched_at", "symbol", "payload"
    )


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, each with its rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "fetched_at", "raw_line", "reason"
    )


def extract_failed_calls(lines: DataFrame) -> DataFrame:
    """Return ``fetched_at``, ``symbol`` and ``error`` for lines that report a failure, without parsing payloads."""
    calls = lines.withColumn(
        "answer", with_pushdown_barrier(_parse_object("raw_line", _ENVELOPE_SCHEMA))
    )
    return calls.select(
        "fetched_at",
        _variant_as_string("answer.symbol").alias("symbol"),
        _variant_as_string("answer.error").alias("error"),
    ).dropna(subset=["symbol", "error"])


def classify_call_outcomes(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``fetched_at``, ``symbol`` and ``outcome`` for every line.

    A line with a symbol is a ``failure`` if it has an error message, regardless of its payload, and a ``success`` if it
    has no error and a valid payload with at least one bar. The outcome of any other line is null.
    """
    parsed = parse_lines(lines)
    # A type mismatch in the payload nulls the entire response, so reparse just the envelope for those lines.
    envelope = when(
        col("reason") == "wrong_types", _parse_object("raw_line", _ENVELOPE_SCHEMA)
    )
    envelope_columns = {
        name: coalesce(name, _variant_as_string(f"envelope.{name}"))
        for name in ("symbol", "error")
    }
    calls = parsed.withColumn("envelope", with_pushdown_barrier(envelope)).withColumns(
        envelope_columns
    )
    outcome = """CASE WHEN symbol IS NULL THEN NULL WHEN error IS NOT NULL THEN 'failure'
        WHEN reason IS NULL AND array_size(payload.timestamp) > 0 THEN 'success' END AS outcome"""
    return calls.selectExpr("line_id", "fetched_at", "symbol", outcome)


def _parse_object(line_col: str, schema: str) -> Column:
    """Parse a line as exactly one JSON object matching ``schema``, returning null for anything else.

    The line is wrapped in an array, followed by a sentinel element containing its hash. The sentinel
    is parsed as the second element only if the object has no trailing content.
    """
    sentinel = xxhash64(line_col).cast("string")
    wrapped = concat(
        lit('{"items":['), line_col, lit(',{"__seal":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{schema}, __seal string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_valid = result["corrupt"].isNull() & (
            get(result["items"], 1)["__seal"] == sentinel
        )
        return when(is_valid, get(result["items"], 0))

    return transform(array(parsed), extract_if_valid)[0]


def _variant_as_string(variant_col: str) -> Column:
    return when(
        schema_of_variant(variant_col) == "STRING", col(variant_col).cast("string")
    )
