"""Jobs that ingest bars into a table.

``run_dir`` is a new directory for one run's landed data and reports. Loads are append-only, so rerunning
one duplicates its bars. See ``plans.maintenance`` for jobs that upsert instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from candlemill.conventions import (
    DAYS_AHEAD,
    EXCHANGE_ZONE,
    HEADER_ROWS,
    HISTORY_YEARS,
    LISTING_SHEET,
    MAX_ATTEMPTS,
    EXCLUDED_MARKET_KEYWORDS,
    FETCH_ROUNDS,
)
from candlemill.functions.numbers import to_double_columns
from candlemill.functions.payloads import is_valid_payload
from candlemill.functions.text import Words
from candlemill.operators.candles import (
    TRADE_COLUMNS,
    candles_to_bars,
    aggregate_daily_candles,
    is_valid_tick,
)
from candlemill.operators.history import (
    answer_problems,
    build_bars_to_load,
    lookback,
    unpack_history,
    with_codes,
)
from candlemill.operators.legacy import with_exchange_time
from candlemill.operators.listing import project_listing, to_universe
from candlemill.operators.projection import project_prices, validate_days_ahead
from candlemill.plans.fetching import (
    read_final_responses,
    land_responses,
    land_attempts,
)
from candlemill.schemas import OHLCV_COLUMNS
from candlemill.sources.files import materialize, new_unique_path, save
from candlemill.sources.json_lines import filter_malformed_lines, parse_lines
from candlemill.sources.providers import Client, Provider
from candlemill.sources.tables import Table, ensure_bar_table
from candlemill.sources.workbooks import (
    scan_workbooks,
    get_sheet_rows,
    get_unreadable_files,
    with_archived_paths,
)


@dataclass(frozen=True)
class ResumableLoadConfig:
    """Batching and retry settings for a resumable load.

    Symbols are split into ``waves`` batches, with up to ``max_tries`` attempts per symbol. ``stop_after`` limits the
    number of batches per run. A payload returned with an error is loaded only if ``trust_failed`` is set.
    """

    waves: int = FETCH_ROUNDS
    max_tries: int = MAX_ATTEMPTS
    stop_after: int | None = None
    trust_failed: bool = False


def load_market(
    spark: SparkSession,
    workbooks: str,
    table_path: str,
    provider: Provider | Client,
    as_of: date,
    years: int = HISTORY_YEARS,
    tz: str = EXCHANGE_ZONE,
    skip_words: Words = EXCLUDED_MARKET_KEYWORDS,
    run_dir: str | None = None,
    sitting: ResumableLoadConfig = ResumableLoadConfig(),
    once: bool = False,
    archive: DataFrame | None = None,
) -> Table:
    """Run the end-to-end load from a directory of listing workbooks to the bar table at ``table_path``.

    An interrupted load for ``as_of`` resumes without refetching completed symbols. A completed load
    runs again from scratch, duplicating its bars, unless ``once`` is set.

    Corrupt workbooks, provider errors and invalid payloads do not fail the job. They are reported in ``run_dir``,
    by default a new directory under ``<table_path>/runs``. See :func:`read_workbooks` for ``archive``.
    """
    table = ensure_bar_table(spark, table_path)
    run_dir = run_dir or new_run_dir(table, "load")
    universe = to_universe(
        project_listing(read_workbooks(spark, workbooks, run_dir, archive=archive)),
        skip_words,
    )
    if table.note(_completion_key(as_of)) and not once:
        table.publish(
            {}, notes={_progress_key(as_of): [], _completion_key(as_of): False}
        )
    resume_load(universe, provider, table, as_of, years, tz, sitting)
    save(answer_problems(read_completed_responses(table, as_of)), f"{run_dir}/errors")
    return table


def new_run_dir(table: Table, job_name: str) -> str:
    """Return a unique path under ``<table>/runs`` for one run's landed data and reports."""
    return new_unique_path(f"{table.path}/runs", job_name)


def read_workbooks(
    spark: SparkSession,
    workbook_dir: str,
    run_dir: str,
    sheet: str = LISTING_SHEET,
    skip_rows: int = HEADER_ROWS,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Parse each workbook once and return the sheet rows. Writes the ``unreadable_workbooks`` report.

    If the directory was restored from an ``archive``, the report uses the paths recorded in that archive.
    """
    scan = materialize(
        scan_workbooks(spark, workbook_dir, sheet, skip_rows), "workbooks"
    )
    unreadable = get_unreadable_files(scan)
    save(
        unreadable if archive is None else with_archived_paths(unreadable, archive),
        f"{run_dir}/unreadable_workbooks",
    )
    return get_sheet_rows(scan)


def load_histories(
    universe: DataFrame,
    provider: Provider | Client,
    table: Table,
    run_dir: str,
    as_of: date,
    years: int = HISTORY_YEARS,
    tz: str = EXCHANGE_ZONE,
) -> None:
    """Fetch each history once and append all valid payloads atomically. Writes ``answers`` and ``errors``."""
    _validate_timezone(table.spark, tz)
    responses = land_responses(universe, provider, f"{run_dir}/answers", as_of, years)
    save(answer_problems(responses), f"{run_dir}/errors")
    table.append(build_bars_to_load(universe, responses, as_of, years, tz))


def resume_load(
    universe: DataFrame,
    provider: Provider | Client,
    table: Table,
    as_of: date,
    years: int = HISTORY_YEARS,
    tz: str = EXCHANGE_ZONE,
    sitting: ResumableLoadConfig = ResumableLoadConfig(),
) -> bool:
    """Load the symbols still pending for ``as_of`` and return whether the load is now complete.

    Each batch's bars are committed atomically with its checkpoint, so an interruption loses at most
    the batch in progress. Responses land under ``<table>/answers``.
    """
    _validate_timezone(table.spark, tz)
    pending = universe.select("code", "symbol").join(
        read_completed_responses(table, as_of), "symbol", "left_anti"
    )
    listing_path = new_unique_path("runs", "listed")
    pending = save(
        pending.withColumn("wave", pmod(xxhash64("symbol"), sitting.waves)),
        f"{table.path}/{listing_path}",
    )
    batch_ids = sorted(row.wave for row in pending.select("wave").distinct().collect())
    for batch_id in batch_ids[: sitting.stop_after]:
        symbols = pending.filter(col("wave") == batch_id)
        landing_path = new_unique_path("answers", "wave")
        responses = land_attempts(
            symbols,
            provider,
            f"{table.path}/{landing_path}",
            as_of,
            years,
            sitting.max_tries,
        )
        accepted = (
            responses if sitting.trust_failed else responses.filter("error IS NULL")
        )
        completed_batches = [
            *table.note(_progress_key(as_of), []),
            {"listed": listing_path, "wave": batch_id, "answers": landing_path},
        ]
        checkpoint = {
            _progress_key(as_of): completed_batches,
            _completion_key(as_of): batch_id == batch_ids[-1],
        }
        table.append(
            build_bars_to_load(symbols, accepted, as_of, years, tz), checkpoint
        )
    return batch_ids[: sitting.stop_after] == batch_ids


def read_completed_responses(table: Table, as_of: date) -> DataFrame:
    """Read the final response for each symbol that :func:`resume_load` has processed for ``as_of``."""
    return read_final_responses(
        table.spark,
        [
            f"{table.path}/{batch['answers']}"
            for batch in table.note(_progress_key(as_of), [])
        ],
    )


def audit_load(table: Table, as_of: date) -> DataFrame:
    """Report the listing count, load outcome and stored bar stats for each code processed for ``as_of``."""
    reader = table.spark.read.schema("code string, symbol string, wave bigint")
    batches = table.note(_progress_key(as_of), [])
    listings = (
        reader.parquet(f"{table.path}/{batch['listed']}").filter(
            col("wave") == batch["wave"]
        )
        for batch in batches
    )
    listings_by_code = reduce(DataFrame.union, listings, reader.parquet()).groupBy(
        "code", "symbol"
    )
    outcome = when(isnotnull("error"), "gave_up").when(isnull("payload"), "no_data")
    outcome = outcome.when(is_valid_payload(), "loaded").otherwise("unsound")
    outcomes = read_completed_responses(table, as_of).select(
        "symbol", "tries", outcome.alias("outcome")
    )
    stored_stats = (
        table.read()
        .groupBy("code")
        .agg(count("*").alias("stored_rows"), F.max("datetime").alias("last_bar"))
    )
    report = (
        listings_by_code.agg(count("*").alias("listings"))
        .join(outcomes, "symbol")
        .drop("symbol")
    )
    return report.join(stored_stats, "code", "left").fillna(0, ["stored_rows"])


def load_and_project(
    universe: DataFrame,
    provider: Provider | Client,
    table: Table,
    run_dir: str,
    as_of: date,
    days: int = DAYS_AHEAD,
) -> DataFrame:
    """Load the universe, then project prices for every stock in the table. Also writes ``projection``."""
    validate_days_ahead(days)
    load_histories(universe, provider, table, run_dir, as_of)
    return save(project_prices(table.read(), as_of, days), f"{run_dir}/projection")


def load_json_lines(lines: DataFrame, table: Table, run_dir: str) -> DataFrame:
    """Append and return the bars from all valid JSON lines. Writes ``quarantine`` and ``errors``.

    If the table has ``line_id`` and ``position`` columns, they record each bar's lineage.
    """
    parsed = parse_lines_once(lines)
    save(filter_malformed_lines(parsed), f"{run_dir}/quarantine")
    valid_lines = parsed.filter("reason IS NULL")
    save(
        valid_lines.filter("error IS NOT NULL").select(
            "line_id", "fetched_at", "symbol", "error"
        ),
        f"{run_dir}/errors",
    )
    return table.scan(table.append(unpack_history(with_codes(valid_lines))))


def parse_lines_once(lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse across outputs. Only malformed lines keep their raw text."""
    parsed = parse_lines(lines).withColumn(
        "raw_line", expr("nvl2(reason, raw_line, NULL)")
    )
    return materialize(parsed, "lines")


def load_trades(
    ticks: DataFrame,
    table: Table,
    run_dir: str,
    as_of: date,
    years: int = HISTORY_YEARS,
) -> DataFrame:
    """Append and return daily bars aggregated from raw trades. Writes ``tick_counts``, computed in the same pass."""
    # Null out invalid ticks to count them in one null-code candle. Unlike an accumulator, this is exact after stage retries.
    masked_ticks = ticks.select(
        when(is_valid_tick(), struct(*TRADE_COLUMNS)).alias("tick")
    ).select("tick.*")
    candles = materialize(aggregate_daily_candles(masked_ticks), "candles")
    counts = candles.selectExpr(
        "sum(trades) AS ticks", "sum(trades) FILTER (WHERE code IS NULL) AS unusable"
    )
    save(counts.fillna(0), f"{run_dir}/tick_counts")
    return table.scan(
        table.append(
            lookback(candles_to_bars(candles.filter("code IS NOT NULL")), as_of, years)
        )
    )


def import_legacy(
    legacy: DataFrame, table: Table, run_dir: str, tz: str = EXCHANGE_ZONE
) -> DataFrame:
    """Append the legacy rows that convert successfully, and return all rows with their ``status``.

    Rows that fail conversion are written to ``quarantine`` with their original text and time zone.
    """
    converted = with_exchange_time(legacy, tz)
    bars = converted.select(
        "legacy_id",
        "status",
        "code",
        col("exchange_time").alias("datetime"),
        *to_double_columns(*OHLCV_COLUMNS),
    )
    save(
        converted.filter("status != 'ok'").drop("exchange_time"),
        f"{run_dir}/quarantine",
    )
    table.append(bars.filter("status = 'ok'"))
    return bars


def _validate_timezone(spark: SparkSession, tz: str) -> None:
    """Fail fast on an invalid time zone, before spending hours on rate-limited requests."""
    spark.sql(
        "SELECT from_utc_timestamp(TIMESTAMP '2000-01-01', :zone)", {"zone": tz}
    ).collect()


def _progress_key(as_of: date) -> str:
    return f"waves loaded for {as_of}"


def _completion_key(as_of: date) -> str:
    return f"load complete for {as_of}"
