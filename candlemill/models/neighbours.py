"""The most similar stocks across the whole market, by an inverted-file search.

Spherical k-means over all n stocks sorts them into about √n cells. Every stock is compared with the members
of its nearest cells, then with those of as many again, and so on. Farther cells yield fewer neighbours, so what
the farther half of the visited cells yielded bounds what the others still hold, and the search ends when that is
little enough.

Stocks and centres stay on the executors: the stocks are cut into chunks, and each is joined with the centres.
A sample of scouts finds out first how many cells it takes, so that the whole market seldom needs a second pass.

A pass is a grid of tiles, in each of which a party of visiting stocks meets the members of a bundle of cells. A stock
is shuffled once for each row and each column of that grid. The grid therefore follows the cluster's size and not the
market's, until its tiles would outgrow a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import groupby, pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    xxhash64,
)

from candlemill.conventions import DateRange, up_to
from candlemill.functions.numbers import elementwise_sum
from candlemill.operators.series import (
    flatten_series,
    pack_series,
    compute_plausible_returns,
)
from candlemill.session import ship_library
from candlemill.sources.files import materialize, materialize_with_metrics

_TRAINING_ITERATIONS = 2
# The cells are ranked this many times as far as the search has come, which serves three widenings.
_PROBE_LOOKAHEAD = 8
_MATMUL_BATCH_SIZE = 2048
# The most shards that a side of a tile is planned for. At the default size, a year of its members takes 240 MB.
_SHARDS_PER_SIDE = 40
# Cells are uneven, so a bundle is split only when it holds this many times what a side is planned for.
_SKEW_FACTOR = 1.5
_MATCHES_SCHEMA = "code string, compared bigint, best array<struct<negated double, neighbour string, rank int>>"


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ``neighbours`` found, and the share of all pairs of stocks that was compared to find them."""

    neighbours: DataFrame
    compared_share: float


def find_similar_stocks(
    stocks: DataFrame,
    period: DateRange,
    neighbours: int = 5,
    min_returns: int = 120,
    recall: float = 0.9,
    shard_size: int = 2048,
) -> NeighbourSearchResult:
    """Each code's ``neighbours`` by the cosine of their returns in ``period``, with 0 for missing days.

    Similarities are exact, and ``recall`` or more of the true neighbours can be expected. Returns without
    any common movement leave no cell to skip. A task compares at most ``shard_size`` stocks with as many at a time.
    About half a shard serves as scouts, but only the matches of all stocks can end the search.
    """
    ship_library(stocks.sparkSession)
    returns = compute_plausible_returns(
        stocks.filter(up_to("datetime", period.end))
    ).filter(col("trade_date") >= period.start)
    packed = pack_series(returns, "daily_return").filter(size("days") >= min_returns)
    moving = packed.filter("exists(`values`, value -> value != 0)")
    vectors, (count, least_hash) = materialize_with_metrics(
        moving, "vectors", "count(*)", "min(xxhash64(code))"
    )
    total = max(count, 1)
    index = _IvfIndex(vectors, period, ceil(total / max(shard_size, sqrt(total))))
    is_seed = xxhash64("code") <= (least_hash or 0) + 2.0**64 / sqrt(total)
    centres, (cells,) = materialize_with_metrics(
        index.learn_centres(is_seed), "centres", "count(*)"
    )
    cores = stocks.sparkSession.sparkContext.defaultParallelism
    placed, ranked = None, -1

    def widen(depth: int, one_in: int) -> tuple[DataFrame, int, int]:
        """Search for ``one_in`` so many stocks from ``depth`` cells on. Gives matches, depth and pairs compared."""
        nonlocal placed, ranked
        grid = _TileGrid.fitting(total, ceil(total / one_in), shard_size, cores)
        is_visitor = pmod(xxhash64("code", lit("scout")), lit(one_in)) == 0
        best, visited = None, range(depth)
        while True:
            if ranked < visited.stop:
                ranked = _PROBE_LOOKAHEAD * visited.stop
                placed = index.place(centres, ranked)
            found = _search_tiles(
                grid.deal(placed, is_visitor, visited), period, neighbours, shard_size
            )
            farther, unvisited = (
                range(visited.stop // 2, visited.stop),
                cells - visited.stop,
            )
            best, (visitors, held, gained, compared) = materialize_with_metrics(
                _merge_top_matches(
                    found if best is None else found.unionByName(best), neighbours
                ),
                "neighbours",
                "count(*)",
                "coalesce(sum(size(best)), 0)",
                f"coalesce(sum(size(filter(best, it -> it.rank >= {farther.start}))), 0)",
                "coalesce(sum(compared), 0)",
            )
            little_left = gained * unvisited <= (1 - recall) * held * len(farther)
            if not unvisited or (held == visitors * neighbours and little_left):
                return best, visited.stop, compared
            # A last few cells are not worth a pass of their own.
            visited = range(
                visited.stop,
                2 * visited.stop if unvisited > 1.5 * visited.stop else cells,
            )

    depth = min(2 * ceil(sqrt(cells)), cells)
    if total > shard_size:
        _, depth, _ = widen(depth, one_in=ceil(2 * total / shard_size))
    best, _, compared = widen(depth, one_in=1)
    rows = best.selectExpr("code", "posexplode(best) AS (index, it)")
    rows = rows.selectExpr(
        "code", "index + 1 AS place", "it.neighbour", "-it.negated AS similarity"
    )
    return NeighbourSearchResult(rows, compared / total**2)


@dataclass(frozen=True)
class _IvfIndex:
    vectors: DataFrame
    period: DateRange
    chunks: int

    def learn_centres(self, is_seed: Column) -> DataFrame:
        """``cell`` and ``centre``, starting from one cell for each stock that ``is_seed``."""
        period = self.period
        seeds = self.vectors.filter(is_seed).withColumn("cell", xxhash64("code"))

        def as_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "cell": batch["cell"],
                        "centre": list(_to_unit_vectors(batch, period)),
                    }
                )

        def member_sums(
            stocks: pa.RecordBatch, vectors: np.ndarray, by_distance: np.ndarray
        ) -> pa.RecordBatch:
            cells, homes = np.unique(by_distance[:, 0], return_inverse=True)
            sums = np.zeros((len(cells), vectors.shape[1]))
            np.add.at(sums, homes, vectors)
            return pa.record_batch({"cell": cells, "centre": list(sums)})

        centres = seeds.mapInArrow(as_centres, "cell bigint, centre array<double>")
        for _ in range(_TRAINING_ITERATIONS):
            sums = self._meet(centres, member_sums, "cell int, centre array<double>")
            centres = sums.groupBy("cell").agg(
                elementwise_sum("centre").alias("centre")
            )
        return centres

    def place(self, centres: DataFrame, count: int) -> DataFrame:
        """Each stock with its ``count`` nearest ``cells`` in order, the first being its ``home``."""

        def with_cells(
            stocks: pa.RecordBatch, vectors: np.ndarray, by_distance: np.ndarray
        ) -> pa.RecordBatch:
            cells = pa.array(list(by_distance[:, :count]))
            return stocks.append_column(
                "home", pa.array(by_distance[:, 0])
            ).append_column("cells", cells)

        schema = f"{self.vectors.schema.toDDL()}, home int, cells array<int>"
        return materialize(self._meet(centres, with_cells, schema), "cells")

    def _meet(
        self, centres: DataFrame, describe: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """``describe`` the stocks, given their unit vectors and, for each, all cells' numbers from the nearest on."""
        period = self.period

        def apply(chunk: pa.Table, copies: pa.Table) -> pa.Table:
            sums = np.stack(copies.sort_by("cell")["centre"].to_numpy())
            directions = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
            )
            parts = []
            for stocks in chunk.drop_columns("chunk").to_batches(
                ceil(_MATMUL_BATCH_SIZE**2 / len(sums))
            ):
                vectors = _to_unit_vectors(stocks, period)
                by_distance = np.argsort(-vectors @ directions.T, kind="stable").astype(
                    np.int32
                )
                parts.append(describe(stocks, vectors, by_distance))
            return pa.Table.from_batches(parts)

        chunks = self.vectors.selectExpr(
            "*", f"int(pmod(hash(code), {self.chunks})) AS chunk"
        )
        copies = centres.selectExpr(
            "*", f"explode(sequence(0, {self.chunks - 1})) AS copy"
        )
        return (
            chunks.groupBy("chunk")
            .cogroup(copies.groupBy("copy"))
            .applyInArrow(apply, schema)
        )


@dataclass(frozen=True)
class _TileGrid:
    bundles: int
    parties: int
    most_members: int

    @classmethod
    def fitting(
        cls, members: int, visitors: int, shard_size: int, cores: int
    ) -> _TileGrid:
        """About a tile per core: fewer if a side would not fill a shard, and more if it would not fit in memory."""
        side = _SHARDS_PER_SIDE * shard_size

        def parts(count: int, wanted: int) -> int:
            return max(min(wanted, ceil(count / shard_size)), ceil(count / side))

        bundles = parts(members, ceil(sqrt(cores)))
        return cls(
            bundles, parts(visitors, cores // bundles), ceil(_SKEW_FACTOR * side)
        )

    def deal(self, placed: DataFrame, is_visitor: Column, ranks: range) -> DataFrame:
        """The rows of each ``tile`` in order: its members by ``home``, then its visitors, whose home is -1.

        A visitor brings those ``cells`` of the bundle that have these ``ranks`` in distance from it. The members of a
        crowded bundle are split over several tiles, even within a cell, and its visitors go to each of them.
        """
        home_bundle = col("home") % self.bundles
        sizes = placed.groupBy(home_bundle.alias("bundle")).count()
        splits = sizes.selectExpr(
            "bundle", f"int(ceil(count / {self.most_members})) AS splits"
        )
        visits = placed.withColumn(
            "cells",
            F.slice("cells", ranks.start + 1, is_visitor.cast("int") * len(ranks)),
        )
        visited = array_distinct(transform("cells", lambda cell: cell % self.bundles))
        roles = visits.select(
            "*", posexplode(array_prepend(visited, home_bundle)).alias("role", "bundle")
        )
        copies = roles.join(broadcast(splits), "bundle").selectExpr(
            "*",
            f"int(pmod(xxhash64(code, role = 0), if(role = 0, splits, {self.parties}))) AS own",
            f"explode(sequence(0, if(role = 0, {self.parties}, splits) - 1)) AS other",
        )
        copies = copies.selectExpr(
            "*",
            "if(role = 0, own, other) AS split",
            "if(role = 0, other, own) AS party",
        )
        is_here = (
            f"(it, place) -> role > 0 AND get(cells, place) % {self.bundles} = bundle"
        )
        tiles = copies.selectExpr(
            "code",
            "days",
            "`values`",
            "if(role = 0, home, -1) AS home",
            f"filter(cells, {is_here}) AS cells",
            f"filter(sequence({ranks.start}, {ranks.stop - 1}), {is_here}) AS ranks",
            f"(split * {self.bundles} + bundle) * {self.parties} + party AS tile",
            f"(split + bundle) * {self.parties} + party AS task",
        )
        # Hashing so few tiles would give some tasks several and others none.
        return tiles.repartitionById(
            self.bundles * self.parties, "task"
        ).sortWithinPartitions("tile", desc("home"))


class _TileMembers:
    """The members of one tile, in blocks that each belong to one cell."""

    def __init__(self) -> None:
        self.blocks: list[tuple[int, int, np.ndarray]] = []
        self.codes: list[str] = []
        self.vectors: list[np.ndarray] = []

    def add(self, stocks: pa.RecordBatch, vectors: np.ndarray) -> None:
        self.blocks.append((stocks["home"][0].as_py(), len(self.codes), vectors))
        self.codes.extend(stocks["code"].to_pylist())
        self.vectors.extend(vectors)

    def best_matches(
        self, visitors: pa.RecordBatch, own: np.ndarray, kept: int
    ) -> pa.RecordBatch:
        """The ``kept`` best members for each visitor's ``own`` vector. Similarities are negated, to sort best first."""
        visiting = np.repeat(np.arange(len(own)), visitors["cells"].value_lengths())
        cells, ranks = (
            visitors[name].flatten().to_numpy() for name in ("cells", "ranks")
        )
        rough = np.full((len(own), kept), -np.inf)
        compared = np.zeros(len(own), np.int64)
        nearest = np.zeros(rough.shape, np.int64)
        found_at = np.zeros(rough.shape, np.int32)
        for cell, first, hosts in self.blocks:
            visits = np.flatnonzero(cells == cell)
            here = visiting[visits]
            scores = own[here] @ hosts.T
            compared[here] += len(hosts)
            gains = scores.max(axis=1) > rough[here].min(axis=1)
            visits, here = visits[gains], here[gains]
            scores = np.hstack([rough[here], scores[gains]])
            top = np.argpartition(scores, -kept, axis=1)[:, -kept:]
            is_new = top >= kept
            earlier = (here[:, None], top % kept)
            rough[here] = np.take_along_axis(scores, top, axis=1)
            nearest[here] = np.where(is_new, first + top - kept, nearest[earlier])
            found_at[here] = np.where(is_new, ranks[visits, None], found_at[earlier])
        met = np.isfinite(rough)
        visitor = np.nonzero(met)[0]
        member = nearest[met].tolist()
        # Computed again pair by pair, because the last digits of a matrix product depend on its shape.
        products = np.reshape(
            [self.vectors[no] for no in member], (len(member), own.shape[1])
        )
        products *= own[visitor]
        codes = pa.array([self.codes[no] for no in member], visitors["code"].type)
        fields = [-np.clip(products.sum(axis=1), -1, 1), codes, found_at[met]]
        matches = pa.StructArray.from_arrays(fields, ["negated", "neighbour", "rank"])
        best = pa.ListArray.from_arrays(
            np.append(0, met.sum(axis=1).cumsum()).astype(np.int32), matches
        )
        return pa.record_batch(
            {"code": visitors["code"], "compared": compared, "best": best}
        )


def _search_tiles(
    tiles: DataFrame, period: DateRange, neighbours: int, shard_size: int
) -> DataFrame:
    """Each visitor's best matches in each tile, with one to spare for itself. Visitors stream past the members."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shards in groupby(
            _split_into_shards(batches, shard_size),
            key=lambda shard: shard["tile"][0].as_py(),
        ):
            members = _TileMembers()
            for shard in shards:
                if shard["home"][0].as_py() >= 0:
                    members.add(shard, _to_unit_vectors(shard, period))
                else:
                    yield members.best_matches(
                        shard, _to_unit_vectors(shard, period), neighbours + 1
                    )

    return tiles.mapInArrow(match, _MATCHES_SCHEMA)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``shard_size`` at a time, and cut wherever the tile or the home changes."""
    for batch in batches:
        changes = (
            np.flatnonzero(
                np.diff(batch["tile"].to_numpy()) | np.diff(batch["home"].to_numpy())
            )
            + 1
        )
        for start, end in pairwise([0, *changes.tolist(), len(batch)]):
            for first in range(start, end, shard_size):
                yield batch[first : min(first + shard_size, end)]


def _merge_top_matches(matches: DataFrame, neighbours: int) -> DataFrame:
    others = "array_distinct(filter(flatten(collect_list(best)), it -> it.neighbour != code))"
    best = expr(f"slice(sort_array({others}), 1, {neighbours}) AS best")
    return matches.groupBy("code").agg(F.sum("compared").alias("compared"), best)


def _to_unit_vectors(
    packed: pa.Table | pa.RecordBatch, period: DateRange
) -> np.ndarray:
    rows, days, values = flatten_series(packed)
    vectors = np.zeros((len(packed), (period.end - period.start).days + 1))
    vectors[rows, days - (period.start - date(1970, 1, 1)).days] = values
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
