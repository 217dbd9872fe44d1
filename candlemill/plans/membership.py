"""Market membership history for each code, stored as validity spans (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from candlemill.operators.editions import merge_spans
from candlemill.sources.tables import TableLayout, Table

_SPANS_LAYOUT = TableLayout(
    "code string, valid_from date, valid_to date, market string, eligible boolean",
    order=("code", "valid_from"),
)


def merge_editions(listing: DataFrame, table_path: str) -> Table:
    """Merge full listing editions into the span table, in any order. A redelivered edition replaces its prior version.

    Earlier editions are not reread: the table stores their spans and records their dates in its metadata.
    """
    spans = Table(listing.sparkSession, table_path, _SPANS_LAYOUT)
    known_editions = set(map(date.fromisoformat, spans.note("editions", [])))
    # Only the edition dates are collected to the driver, about twelve per year.
    incoming_editions = {
        row.edition for row in listing.select("edition").distinct().collect()
    }
    if incoming_editions:
        editions = [
            edition.isoformat()
            for edition in sorted(known_editions | incoming_editions)
        ]
        spans.replace(
            merge_spans(spans.read(), known_editions, listing, incoming_editions),
            notes={"editions": editions},
        )
    return spans
