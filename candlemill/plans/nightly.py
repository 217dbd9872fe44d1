"""Incremental nightly refresh that parses only unmerged lines and rewrites only changed monthly partitions."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, when, xxhash64

from candlemill.conventions import DAYS_AHEAD, HISTORY_YEARS, DateRange, up_to
from candlemill.operators.history import (
    get_latest_bar_per_day,
    unpack_history,
    with_codes,
)
from candlemill.operators.projection import (
    fit_trends,
    validate_days_ahead,
    evaluate_trend,
)
from candlemill.operators.revisions import find_changed_bars, merge_bars
from candlemill.plans.ingest import parse_lines_once
from candlemill.sources.files import materialize
from candlemill.sources.json_lines import filter_lines_with_bars, filter_malformed_lines
from candlemill.sources.tables import BAR_LAYOUT, TableLayout, Table

QUARANTINE_LAYOUT = TableLayout(
    "line_id bigint, fetched_at timestamp_ntz, raw_line string, reason string"
)
PROJECTION_LAYOUT = TableLayout(
    "code string, closes bigint, last_date date, projected_close double",
    order=("code",),
)
# Deduplication order for landed bars with the same code and date: the highest value takes precedence.
LINE_PRECEDENCE = ("fetched_at", "line_id", "datetime", "position")

_OFFERED_LAYOUT = BAR_LAYOUT.plus(
    "fetched_at timestamp_ntz, line_id bigint, position int"
)
_PROGRESS = "merged lines"


@dataclass(frozen=True)
class _Progress:
    """Checkpoint of a run: its period, the highest merged line ID and a checksum of all merged line IDs."""

    start: str
    end: str
    last_id: int
    checksum: int

    @property
    def period(self) -> DateRange:
        return DateRange(date.fromisoformat(self.start), date.fromisoformat(self.end))

    def is_merged(self) -> Column:
        return (col("line_id") <= self.last_id) & up_to("fetched_at", self.period.end)


def refresh_nightly(
    table: Table,
    lines: DataFrame,
    out_dir: str,
    as_of: date,
    years: int = HISTORY_YEARS,
    days: int = DAYS_AHEAD,
) -> DataFrame:
    """Merge lines fetched up to ``as_of``, trim the table to its retention period and project every stock's price.

    Trimming also removes bars dated after ``as_of``. In ``out_dir``, malformed lines are appended to
    ``quarantine`` and ``projection`` is overwritten. Received bar versions are kept in ``<table>/offered``,
    so that a late-arriving line cannot overwrite a more recently fetched bar.
    """
    validate_days_ahead(days)
    spark = table.spark
    period = DateRange.trailing(as_of, years)
    checkpoint, next_checkpoint = _resolve_progress(lines, table, period)
    is_unmerged = ~checkpoint.is_merged() if checkpoint else lit(True)
    parsed = parse_lines_once(lines.filter(up_to("fetched_at", as_of) & is_unmerged))
    quarantine = Table(spark, f"{out_dir}/quarantine", QUARANTINE_LAYOUT)
    quarantine.append(
        filter_malformed_lines(parsed).join(quarantine.read(), "line_id", "left_anti")
    )
    bar_versions = Table(spark, f"{table.path}/offered", _OFFERED_LAYOUT)
    months = set(bar_versions.append(get_latest_bars(parsed)))

    months.update(
        bar_versions.partitions_beyond(checkpoint.period)
        if checkpoint
        else bar_versions.partitions
    )
    months = {
        month
        for month in months
        if bar_versions.layout.partition_of(period.start) <= month <= str(period.end)
    }
    needs_merge = (
        is_unmerged | ~checkpoint.period.covers("datetime")
        if checkpoint
        else is_unmerged
    )
    latest_bars = get_latest_bar_per_day(
        bar_versions.read(months).filter(period.covers("datetime")), *LINE_PRECEDENCE
    )
    changes = materialize(
        find_changed_bars(table.read(months), latest_bars.filter(needs_merge)),
        "changes",
    )
    out_of_range = table.read(table.partitions_beyond(period)).filter(
        isnull("datetime") | ~period.covers("datetime")
    )
    affected_partitions = table.partitions_of(
        changes.select("datetime").union(out_of_range.select("datetime"))
    )
    merged = merge_bars(
        table.read(affected_partitions).filter(period.covers("datetime")), changes
    )
    table.replace(merged, affected_partitions, {_PROGRESS: asdict(next_checkpoint)})
    for append_only_table in (quarantine, bar_versions):
        append_only_table.compact(recent_only=True)

    trends = fit_trends(table.read()).withColumn(
        "projected_close", evaluate_trend(lit(as_of + timedelta(days)))
    )
    return (
        Table(spark, f"{out_dir}/projection", PROJECTION_LAYOUT).replace(trends).read()
    )


def get_latest_bars(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each code and date in the parsed lines."""
    return get_latest_bar_per_day(
        unpack_history(with_codes(filter_lines_with_bars(parsed))), *LINE_PRECEDENCE
    )


def _resolve_progress(
    lines: DataFrame, table: Table, period: DateRange
) -> tuple[_Progress | None, _Progress]:
    """Return the checkpoint to resume from and the one to save after this run. Reads only line IDs and fetch times.

    IDs normally increase as lines land. If a new line appears within the already merged range, or ``as_of``
    moves backwards, the first checkpoint is ``None`` and all lines are merged again.
    """
    checkpoint = _Progress(**table.note(_PROGRESS)) if table.note(_PROGRESS) else None
    was_merged = checkpoint.is_merged() if checkpoint else lit(False)
    id_hash = xxhash64("line_id")
    eligible_lines = lines.filter(up_to("fetched_at", period.end))
    stats = eligible_lines.agg(
        F.max("line_id"), bit_xor(id_hash), bit_xor(when(was_merged, id_hash))
    ).first()
    last_id, checksum, merged_checksum = (value or 0 for value in stats)
    can_resume = (
        checkpoint
        and checkpoint.checksum == merged_checksum
        and checkpoint.period.end <= period.end
    )
    return checkpoint if can_resume else None, _Progress(
        str(period.start), str(period.end), last_id, checksum
    )
