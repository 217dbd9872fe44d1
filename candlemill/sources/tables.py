"""Parquet tables with atomic commits.

Spark's own overwrite deletes existing data before the write finishes, and its append exposes partial
output. Here every write goes to a new folder, and a small versioned JSON manifest then lists the folders
that make up the table. A job that fails midway leaves the previous version readable, and a change
to one partition does not rewrite any other. Use one writer per table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, trunc
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.conventions import DateRange
from candlemill.sources import files

PartitionFolders = dict[str, list[str]]
CommitMetadata = Mapping[str, Any]

_PARTITION_COLUMN = "part"
# Spark's partition name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition date column and granularity, and sort order within files."""

    schema: str
    dated_by: str | None = None
    grain: str = "month"
    order: tuple[str, ...] = ()

    def plus(self, fields: str) -> TableLayout:
        """Return a copy of this layout with ``fields`` appended to the schema."""
        return TableLayout(
            f"{self.schema}, {fields}", self.dated_by, self.grain, self.order
        )

    def partition(self) -> Column:
        """Return a row's partition value: the first date of its day, week, month, quarter or year."""
        if self.dated_by is None:
            return lit("all")
        day = col(self.dated_by).cast("date")
        return day if self.grain == "day" else trunc(day, self.grain)

    def partition_of(self, day: date) -> str:
        """Return the name of the partition that contains ``day``."""
        months = {"month": 1, "quarter": 3, "year": 12}.get(self.grain)
        if months:
            return date(day.year, day.month - (day.month - 1) % months, 1).isoformat()
        return (
            day - timedelta(day.weekday() if self.grain == "week" else 0)
        ).isoformat()


# A nightly update affects only the newest and oldest month, and sorting by code lets lookups skip Parquet pages.
BAR_LAYOUT = TableLayout(schemas.BARS, dated_by="datetime", order=("code", "datetime"))


class Table:
    """The latest version of the table at ``path``, which is created if it does not exist.

    Each commit can include ``notes``: small metadata values stored atomically with the data, such as
    the ID of the last batch applied. Jobs use them to resume. If ``name`` is given, the table is
    registered as a temp view that is refreshed on every commit made through this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.name = name
        self.schema = StructType.fromDDL(layout.schema)
        self._state = _read_latest_state(spark, self.path)
        if self._state is None:
            if set(files.list_names(spark, self.path)) - {"versions"}:
                raise FileExistsError(
                    f"{self.path} holds files that a new table would not show"
                )
            self._store(
                {"version": 0, "layout": asdict(layout), "folders": {}, "notes": {}}
            )
        if _layout_from_state(self._state) != layout:
            raise ValueError(
                f"{self.path} holds a table of {_layout_from_state(self._state)}, not of {layout}"
            )
        self._refresh_view()

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def partitions(self) -> list[str]:
        return sorted(self._state["folders"])

    def note(self, name: str, default: Any = None) -> Any:
        return self._state["notes"].get(name, default)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of this version, optionally limited to ``partitions``. Later commits don't affect it."""
        folders = self._state["folders"]
        return self.scan(
            folders
            if partitions is None
            else {name: folders.get(name, []) for name in partitions}
        )

    def read_period(self, period: DateRange) -> DataFrame:
        """Read the rows dated in ``period``. Other partitions are pruned without listing or opening their files."""
        first = self.layout.partition_of(period.start)
        last = self.layout.partition_of(period.end)
        df = self.read(name for name in self.partitions if first <= name <= last)
        return df.filter(period.covers(self.layout.dated_by))

    def partitions_beyond(self, period: DateRange) -> list[str]:
        """Return the partitions that may contain rows whose date is null or outside ``period``."""
        upper_bound = self.layout.partition_of(period.end + timedelta(1))
        return [
            name
            for name in self.partitions
            if not period.start.isoformat() <= name < upper_bound
        ]

    def scan(self, folders: PartitionFolders) -> DataFrame:
        """Read the rows in ``folders``, whether committed or only staged."""
        paths = [
            f"{self.path}/{folder}" for group in folders.values() for folder in group
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of ``df`` belong to; at most one per date."""
        distinct_df = df.select(
            self.layout.partition().alias(_PARTITION_COLUMN)
        ).distinct()
        return sorted(
            name or _NULL_PARTITION
            for (name,) in distinct_df.select(
                col(_PARTITION_COLUMN).cast("string")
            ).collect()
        )

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> PartitionFolders:
        """Append ``df`` without rewriting existing files. Return the new folders, which :meth:`scan` can read."""
        staged = self.stage(df)
        self.publish(staged, notes=notes)
        return staged

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        notes: CommitMetadata | None = None,
    ) -> Table:
        """Drop ``partitions`` (all by default) and add ``df`` in a single commit."""
        self.publish(
            self.stage(df), self.partitions if partitions is None else partitions, notes
        )
        return self

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing rows, updates)``."""
        if not self.partitions:
            self.append(merge_fn(self.read(), updates), notes)
            return
        with files.cached(updates):
            affected_partitions = self.partitions_of(updates)
            self.replace(
                merge_fn(self.read(affected_partitions), updates),
                affected_partitions,
                notes,
            )

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Insert ``updates``, replacing existing rows with the same ``keys``."""
        self.merge(
            updates,
            lambda existing, new: existing.join(
                new, list(keys), "left_anti"
            ).unionByName(new),
            notes,
        )

    def stage(self, df: DataFrame, clustered: bool = False) -> PartitionFolders:
        """Write ``df`` to a new folder that is not visible to readers until it is committed.

        If ``clustered``, range-partition the files by the layout's sort order, at the cost of reading the input twice.
        """
        folder = files.new_unique_path("data", f"{self.version + 1:010d}")
        df = df.select(
            *self.schema.names, self.layout.partition().alias(_PARTITION_COLUMN)
        )
        df = df.to(StructType([*self.schema.fields, df.schema[_PARTITION_COLUMN]]))
        if clustered and self.layout.order:
            df = df.withColumn("_origin", spark_partition_id())
            df = df.repartitionByRange(
                _PARTITION_COLUMN, *self.layout.order, "_origin"
            ).drop("_origin")
        elif self.layout.dated_by is not None:
            # Rebalancing splits a large partition across tasks and coalesces small ones into few files.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        sorted_df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.order)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.split("=", 1)[1]: [f"{folder}/{name}"]
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def publish(
        self,
        staged: PartitionFolders,
        dropped: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Commit a new version that removes the ``dropped`` partitions and adds the ``staged`` folders."""
        dropped = set(dropped)
        folders = {
            name: group
            for name, group in self._state["folders"].items()
            if name not in dropped
        }
        self._advance(
            folders
            | {name: folders.get(name, []) + group for name, group in staged.items()},
            notes,
        )

    def withdraw(
        self, staged: PartitionFolders, instead: PartitionFolders | None = None
    ) -> None:
        """Commit a new version without the folders of an earlier write, whether or not that write was committed."""
        remaining = {
            name: [folder for folder in group if folder not in staged.get(name, ())]
            + (instead or {}).get(name, [])
            for name, group in self._state["folders"].items()
        }
        self._advance({name: group for name, group in remaining.items() if group})

    def compact(self, min_writes: int = 8, recent_only: bool = False) -> None:
        """Compact the partitions fragmented by ``min_writes`` or more appends.

        With ``recent_only``, previously compacted data is skipped until as many writes have followed it as it contains.
        This limits write amplification, so a job can call this after every append.
        """
        fragmented = {
            name: _select_folders_to_compact(group) if recent_only else group
            for name, group in self._state["folders"].items()
            if len(group) >= min_writes
        }
        if fragmented:
            self.withdraw(
                fragmented, instead=self.stage(self.scan(fragmented), clustered=True)
            )

    def unused_folders(self) -> list[str]:
        """List the folders not used by this version or an in-progress write, for a retention policy to remove."""
        referenced = {
            folder for group in self._state["folders"].values() for folder in group
        }
        return [
            f"{self.path}/data/{write_folder}/{name}"
            for write_folder in files.list_names(self.spark, f"{self.path}/data")
            if int(write_folder.partition("-")[0]) <= self.version
            for name in files.list_names(self.spark, f"{self.path}/data/{write_folder}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
            and f"data/{write_folder}/{name}" not in referenced
        ]

    def _advance(
        self, folders: PartitionFolders, notes: CommitMetadata | None = None
    ) -> None:
        metadata = {**self._state["notes"], **(notes or {})}
        self._store(
            self._state
            | {"version": self.version + 1, "folders": folders, "notes": metadata}
        )
        self._refresh_view()

    def _refresh_view(self) -> None:
        if self.name:
            self.read().createOrReplaceTempView(self.name)

    def _store(self, state: dict[str, Any]) -> None:
        path = f"{self.path}/versions/{state['version']:010d}.json"
        files.create_file(self.spark, path, json.dumps(state, indent=1).encode())
        self._state = state


def ensure_bar_table(
    spark: SparkSession,
    path: str,
    layout: TableLayout = BAR_LAYOUT,
    name: str | None = None,
) -> Table:
    """Open the seven-column bar table at ``path``, creating it if it does not exist. Existing rows are preserved."""
    return Table(spark, path, layout, name)


def open_table(spark: SparkSession, path: str, name: str | None = None) -> Table:
    """Open an existing table with the layout it was created with."""
    state = _read_latest_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"there is no table in {path}")
    return Table(spark, path, _layout_from_state(state), name)


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    """Return the last two folders, plus each preceding one that spans no more versions than its successors combined."""
    versions = [int(folder.split("/")[1].partition("-")[0]) for folder in folders]
    start = max(len(folders) - 2, 0)
    while (
        start > 1
        and versions[start - 1] - versions[start - 2]
        <= versions[-1] - versions[start - 1]
    ):
        start -= 1
    return folders[start:]


def _read_latest_state(spark: SparkSession, path: str) -> dict[str, Any] | None:
    manifests = [
        name
        for name in files.list_names(spark, f"{path}/versions")
        if name.endswith(".json")
    ]
    return (
        json.loads(files.read_bytes(spark, f"{path}/versions/{manifests[-1]}"))
        if manifests
        else None
    )


def _layout_from_state(state: dict[str, Any]) -> TableLayout:
    return TableLayout(**state["layout"] | {"order": tuple(state["layout"]["order"])})
