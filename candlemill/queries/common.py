"""Default dates and setup helpers shared by the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.conventions import DateRange
from candlemill.operators.listing import get_current_universe
from candlemill.sources.archive_client import ArchiveClient
from candlemill.sources.dataset import read_table
from candlemill.sources.files import new_scratch_path
from candlemill.sources.history_source import HistorySource, register_history_source
from candlemill.sources.providers import RateLimits, Client, ReplayProvider
from candlemill.sources.tables import BAR_LAYOUT, TableLayout, Table, ensure_bar_table
from candlemill.sources.workbooks import extract_archive

# Default as-of dates for history loads and charts, and the training data cutoff.
LOAD_DATE = date(2025, 3, 14)
CHART_DATE = date(2025, 2, 28)
TRAINED_UNTIL = date(2024, 8, 31)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "job")


def read_listed_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eligible rows from the dataset's latest listing snapshot."""
    return get_current_universe(read_table(spark, data_dir, "listing"))


def create_replay_provider(
    spark: SparkSession, data_dir: str, **options
) -> ReplayProvider:
    """Create a provider that replays the dataset's archived responses."""
    return ReplayProvider(read_table(spark, data_dir, "responses"), **options)


def create_history_source(
    spark: SparkSession, data_dir: str, client: Client | None, as_of: date
) -> HistorySource:
    """Create a three-year data source for all eligible symbols, backed by ``client`` (default: archived responses)."""
    client = client or ArchiveClient.over(read_table(spark, data_dir, "responses"))
    limits = RateLimits(spark.sparkContext.defaultParallelism)
    return register_history_source(
        read_listed_universe(spark, data_dir), client, DateRange.trailing(as_of), limits
    )


def restore_workbook_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> str:
    """Extract the dataset's archived workbooks to files and return the folder path."""
    return extract_archive(
        read_table(spark, data_dir, "listing_workbooks"),
        resolve_output_folder(spark, out_dir),
    )


def get_seeded_table(
    spark: SparkSession, data_dir: str, out_dir: str, layout: TableLayout = BAR_LAYOUT
) -> Table:
    """Return the writable ``stocks`` table in ``out_dir``, seeding it with the dataset's bars if it is new."""
    table = ensure_bar_table(spark, f"{out_dir}/stocks", layout)
    if table.version == 0:
        table.append(read_table(spark, data_dir, "stocks"))
    return table
