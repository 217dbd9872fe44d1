"""Search price histories for subsequences similar to a stock's latest closes, using dynamic time warping (DTW).

Computing DTW for every subsequence is expensive, so most are pruned with the LB_Keogh lower bound, their distance
from the pattern's envelope (Keogh and Ratanamahatana, 2005). The result is the same as for an exhaustive search.

Subsequences are materialized only inside tasks. An industry's histories are split into blocks, and its short query
patterns into much larger blocks. Each task takes one block of each and emits the top matches per pattern. A large
industry is therefore split into many fixed-size tasks, and the output grows with the number of stocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, row_number, size

from candlemill.operators.listing import get_latest_entries
from candlemill.operators.series import get_daily_closes, flatten_series, pack_series
from candlemill.operators.skew import skew_join
from candlemill.session import ship_library
from candlemill.sources.files import materialize

HISTORIES_PER_BATCH = 64

# Distances are rounded to this many decimals for comparison, so that floating-point error does not break ties.
_DECIMALS = 6
_NUM_INITIAL_CANDIDATES = 64
_MATCH_SORT_COLUMNS = ("rounded", "match_code", "match_end")
_MATCHES_SCHEMA = "code string, match_code string, match_end date, distance double, rounded double, later_return double"


@dataclass(frozen=True)
class MatchConfig:
    """Search settings: subsequences have ``length`` closes, and DTW aligns points at most ``warp`` positions apart.

    The top ``matches`` results are kept, each with its forward return over the next ``ahead`` closes.
    """

    length: int = 20
    warp: int = 2
    ahead: int = 5
    matches: int = 3

    def __post_init__(self) -> None:
        if self.length < 2 or self.warp < 0 or self.ahead < 1 or self.matches < 1:
            raise ValueError(f"no stretch can be matched with {self}")


def find_similar_subsequences(
    stocks: DataFrame,
    listing: DataFrame,
    config: MatchConfig = MatchConfig(),
    histories_per_task: int = HISTORIES_PER_BATCH,
    patterns_per_task: int = 4096,
) -> DataFrame:
    """Match each code's latest daily closes against earlier subsequences of its peers, ranked by ``place``.

    Subsequences are standardised, and constant ones are excluded. A code's peers are itself and the codes in its
    latest industry, and each contributes only its best match. To avoid look-ahead bias, a match's forward-return
    window must end before the pattern starts. Ties are broken by ``match_code``, then ``match_end``, both ascending.
    """
    ship_library(stocks.sparkSession)
    series = pack_series(get_daily_closes(stocks), "close").filter(
        size("days") >= config.length
    )
    series = series.join(get_latest_entries(listing, "industry"), "code", "left")
    peer_group = expr(
        "struct(industry IS NULL AS alone, coalesce(industry, code) AS name)"
    )
    series = materialize(
        series.select(peer_group.alias("peers"), "code", "days", "values"), "series"
    )
    block_counts = series.groupBy("peers").agg(
        ceil(count("*") / histories_per_task).alias("history_blocks"),
        ceil(count("*") / patterns_per_task).alias("pattern_blocks"),
    )
    with_block_counts = skew_join(series, block_counts, ["peers"])

    def assign_blocks(side: str, other_side: str) -> DataFrame:
        return with_block_counts.selectExpr(
            *(f"`{name}`" for name in series.columns),
            f"{side == 'pattern'} AS is_pattern",
            f"pmod(xxhash64(code), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    tail_slices = {
        name: F.slice(name, -config.length, config.length)
        for name in ("days", "values")
    }
    block_pairs = assign_blocks("history", "pattern").unionByName(
        assign_blocks("pattern", "history").withColumns(tail_slices)
    )
    block_pairs = block_pairs.groupBy("peers", "history_block", "pattern_block")

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        is_pattern = block_pair["is_pattern"].to_numpy()
        return _match_patterns(
            block_pair.filter(is_pattern), block_pair.filter(~is_pattern), config
        )

    return _select_top_matches(
        block_pairs.applyInArrow(search_block_pair, _MATCHES_SCHEMA), config
    )


def find_pattern(
    stocks: DataFrame, pattern: Sequence[float], cutoff_date: date, config: MatchConfig
) -> DataFrame:
    """Find the subsequences most similar to ``pattern`` across the market, at any price level, at most one per code.

    A match's forward-return window must end before ``cutoff_date``. A constant pattern has no matches.
    """
    if len(pattern) != config.length or not np.isfinite(pattern).all():
        raise ValueError(f"the pattern needs {config.length} finite values")
    ship_library(stocks.sparkSession)
    epoch_days = [(cutoff_date - date(1970, 1, 1)).days] * len(pattern)
    query = pa.table(
        {"code": [""], "days": [epoch_days], "values": [np.array(pattern, float)]}
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), HISTORIES_PER_BATCH):
                yield from _match_patterns(
                    query, pa.table(batch.slice(offset, HISTORIES_PER_BATCH)), config
                ).to_batches()

    matches = pack_series(get_daily_closes(stocks), "close").mapInArrow(
        search_batches, _MATCHES_SCHEMA
    )
    return _select_top_matches(
        matches.orderBy(*_MATCH_SORT_COLUMNS).limit(config.matches), config
    ).drop("code")


class SubsequenceIndex:
    """Index of all subsequences with a complete forward-return window. ``warped`` counts the full DTW computations."""

    def __init__(
        self,
        series_ids: np.ndarray,
        days: np.ndarray,
        closes: np.ndarray,
        config: MatchConfig,
    ):
        ends = np.arange(config.length - 1, len(closes) - config.ahead)
        ends = ends[
            series_ids[ends - config.length + 1] == series_ids[ends + config.ahead]
        ]
        self.shapes, non_constant = standardise(
            closes[ends + np.arange(1 - config.length, 1)[:, None]]
        )
        ends = ends[non_constant]
        self.owners = series_ids[ends]
        self.last_days = days[ends]
        self.known_on = days[ends + config.ahead]
        self.later_returns = closes[ends + config.ahead] / closes[ends] - 1
        self.likeness, self.warped = config, 0

    def best(
        self, pattern: np.ndarray, cutoff_day: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the top matches, at most one per series.

        Only subsequences whose forward return is known before ``cutoff_day`` are eligible. DTW is first computed
        for those with the smallest lower bounds, and their distances are used to prune most of the rest.
        """
        eligible = np.flatnonzero(self.known_on < cutoff_day)
        lower_bounds = compute_lb_keogh(pattern, self.shapes, self.likeness.warp)[
            eligible
        ]
        group_starts = np.flatnonzero(np.diff(self.owners[eligible], prepend=-1))
        group_sizes = np.diff(group_starts, append=len(eligible))
        initial_mask = lower_bounds == np.minimum.reduceat(
            lower_bounds, group_starts
        ).repeat(group_sizes)
        if len(eligible) > _NUM_INITIAL_CANDIDATES:
            initial_mask[
                np.argpartition(lower_bounds, _NUM_INITIAL_CANDIDATES)[
                    :_NUM_INITIAL_CANDIDATES
                ]
            ] = True
        _, upper_bounds = self._best_per_owner(pattern, eligible[initial_mask])
        thresholds = (
            np.minimum(
                upper_bounds,
                np.sort(upper_bounds)[: self.likeness.matches].max(initial=0),
            )
            + 2 * 10.0**-_DECIMALS
        )
        indices, distances = self._best_per_owner(
            pattern, eligible[lower_bounds <= thresholds.repeat(group_sizes)]
        )
        top_k = np.argsort(distances.round(_DECIMALS), kind="stable")[
            : self.likeness.matches
        ]
        return indices[top_k], distances[top_k]

    def _best_per_owner(
        self, pattern: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.warped += len(indices)
        distances = compute_dtw_distances(
            pattern, self.shapes.take(indices, axis=1), self.likeness.warp
        )
        order = np.lexsort((distances.round(_DECIMALS), self.owners[indices]))
        best = order[np.diff(self.owners[indices[order]], prepend=-1) > 0]
        return indices[best], distances[best]


def standardise(subsequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-constant columns scaled to zero mean and unit variance, and their original indices."""
    ranges = np.ptp(subsequences, axis=0)
    non_constant = np.flatnonzero(ranges)
    scaled = (subsequences - subsequences[0]).take(non_constant, axis=1) / ranges[
        non_constant
    ]
    return (scaled - scaled.mean(axis=0)) / scaled.std(axis=0), non_constant


def compute_lb_keogh(
    pattern: np.ndarray, candidates: np.ndarray, radius: int
) -> np.ndarray:
    """Compute the LB_Keogh lower bound on each column's DTW distance: its distance from the pattern's envelope."""
    sum_squares = (candidates[0] - pattern[0]) ** 2 + (
        candidates[-1] - pattern[-1]
    ) ** 2
    values = pattern.tolist()
    for i in range(1, len(values) - 1):
        window = values[max(i - radius, 0) : i + radius + 1]
        sum_squares += (
            candidates[i] - candidates[i].clip(min(window), max(window))
        ) ** 2
    return np.sqrt(sum_squares)


def compute_dtw_distances(
    pattern: np.ndarray, candidates: np.ndarray, radius: int
) -> np.ndarray:
    """Compute each column's DTW distance to ``pattern``: the Euclidean distance along the optimal warping path."""
    prev_row = {-1: np.zeros(candidates.shape[1])}
    for row, value in enumerate(pattern):
        band_start = max(row - radius, 0)
        current_row = {}
        cost = np.inf
        for column, squared_diff in enumerate(
            (candidates[band_start : row + radius + 1] - value) ** 2, band_start
        ):
            prev_cost = np.minimum(
                prev_row.get(column - 1, np.inf), prev_row.get(column, np.inf)
            )
            current_row[column] = cost = squared_diff + np.minimum(prev_cost, cost)
        prev_row = current_row
    return np.sqrt(prev_row[len(pattern) - 1])


def _select_top_matches(matches: DataFrame, config: MatchConfig) -> DataFrame:
    rank = row_number().over(Window.partitionBy("code").orderBy(*_MATCH_SORT_COLUMNS))
    ranked = matches.select(
        "code",
        rank.alias("place"),
        "match_code",
        "match_end",
        "distance",
        "later_return",
    )
    return ranked.filter(col("place") <= config.matches)


def _match_patterns(
    queries: pa.Table, histories: pa.Table, config: MatchConfig
) -> pa.Table:
    histories = histories.sort_by("code")
    subsequences = SubsequenceIndex(*flatten_series(histories), config)
    _, days, closes = (
        array.reshape(-1, config.length) for array in flatten_series(queries)
    )
    patterns, non_constant = standardise(closes.T)
    query_indices = []
    match_indices = []
    distances = []
    for query_idx, pattern in zip(non_constant, patterns.T):
        top_indices, top_distances = subsequences.best(pattern, days[query_idx, 0])
        query_indices += [query_idx] * len(top_indices)
        match_indices.extend(top_indices)
        distances.extend(top_distances)
    match_indices = np.array(match_indices, int)
    distances = np.array(distances, float)
    return pa.table(
        {
            "code": queries["code"].take(np.array(query_indices, int)),
            "match_code": histories["code"].take(subsequences.owners[match_indices]),
            "match_end": pa.array(subsequences.last_days[match_indices], pa.date32()),
            "distance": distances,
            "rounded": distances.round(_DECIMALS),
            "later_return": subsequences.later_returns[match_indices],
        }
    )
