"""Detect benchmark contamination in documents, even when an item's numbers, names and units have been changed.

Items and documents are normalised to templates in the three views of ``templates.canonicalise``, and their token
windows are joined on the window hash. Windows aligned at the same offset must bind their slots consistently: values
in the item must map one-to-one to values in the document.

The join avoids a cross product of documents and items. Items with the same template are matched once. Only *rare*
windows, which occur in few templates, generate candidate document-template pairs; *common* windows, such as an
instruction that prefixes every item, are then looked up for those candidates only. A template that rare windows cannot
identify is also indexed as a single window. A Bloom filter drops nearly all other document windows before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
)

from candlemill.llm.batches import Batches, lists, map_batches, iter_text_slices
from candlemill.llm.bloom import BloomFilter, bloom_might_contain
from candlemill.llm.frames import identity, wrap_with_key, store, text_column, unwrap
from candlemill.llm.templates import FULL_TEMPLATE, WORDING, Tokens, canonicalise
from candlemill.operators.skew import skew_join

# Hash types: a window, a template prefix, a whole template, or a whole template that makes up the entire text.
_PART, _OPENING, _WHOLE, _ALONE = range(4)
_KEY_TYPE = pa.struct({"unnamed": pa.bool_(), "id": pa.int64(), "digest": pa.int64()})
_WINDOW_TYPE = pa.struct(
    {
        "window": pa.int64(),
        "counted_as": pa.int64(),
        "start": pa.int32(),
        "slots": pa.list_(pa.int32()),
    }
)
_ITEM_VIEW_SCHEMA = pa.schema(
    {"item": _KEY_TYPE}
    | dict.fromkeys(["view", "n_tokens", "n_words"], pa.int32())
    | dict.fromkeys(["family", "template", "alone", "opening"], pa.int64())
    | {"asked": pa.list_(pa.int64()), "windows": pa.list_(_WINDOW_TYPE)}
)
_CANDIDATE_WINDOW_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "window": pa.int64(),
        "place": pa.int32(),
        "given": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have ``window`` tokens, at least half of them plain words, and are rare if they occur in at most
    ``max_sharing`` templates. For a window without slots, each wording counts as a template. An item's ``own`` tokens
    are in no window shared with another template, and its ``telling`` tokens are in no common window. A fraction of
    up to ``slot_tolerance`` of the slots at one offset may violate the one-to-one mapping, since two numbers can be
    equal by chance. Subject to that, an item matches if any of these rules holds:

    - The matching windows cover at least ``min_tokens`` of the ``own`` tokens.
    - They cover ``min_share`` of the ``own`` or of the ``telling`` tokens, and either that amounts to at least
      ``window`` tokens or ``min_share`` of the whole item is covered too.
    - The document contains the whole template. A template with fewer than ``shortest_item`` tokens or
      ``fewest_words`` plain words could occur anywhere by chance, so it must match the entire document. A template
      without plain words never matches.
    """

    window: int = 8
    max_sharing: int = 4
    shortest_item: int = 4
    fewest_words: int = 3
    slot_tolerance: float = 0.2
    min_tokens: int = 13
    min_share: float = 0.7

    def is_enough(self) -> Column:
        """Return whether the ``covered`` tokens, out of ``n_tokens``, satisfy either of the first two rules."""

        def count_covered(token_col: str) -> Column:
            return size(array_intersect("covered", token_col))

        def meets_min_share(token_col: str) -> Column:
            is_significant = (count_covered(token_col) >= self.window) | (
                size("covered") / col("n_tokens") >= self.min_share
            )
            return (
                count_covered(token_col) / greatest(size(token_col), lit(1))
                >= self.min_share
            ) & is_significant

        return (
            (count_covered("own") >= self.min_tokens)
            | meets_min_share("own")
            | meets_min_share("telling")
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark lookup index, materialized in shared storage.

    ``windows`` holds the windows of each distinct ``template``. ``variants`` has one row per template and pattern of
    equal slot values, with the smallest ``item`` that has the pattern and that item's slot values in ``asked``.
    """

    windows: DataFrame
    variants: DataFrame
    overlap: OverlapConfig


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best matching item, if any, for each row.

    The best match is described by its ``item_id``, its token ``coverage``, and ``reparameterised``, which is true if
    that coverage is only reached with different slot values. Ties go to an item with its original slot values, then
    to the smallest id. Items that share a full template are counted in the view that matches the most of them.

    ``benchmark`` must have ``item_id`` and ``text``. Duplicate items count once, and every item with at least one
    word is searched for. Texts are never truncated. Null and empty texts match nothing on either side, and an empty
    benchmark flags no documents. Duplicate rows in ``docs`` get the same result.
    """
    match_rank = struct(
        (-col("coverage")).alias("lack"), "reparameterised", "item"
    ).alias("best")
    matches = (
        _matches(docs, index_benchmark(benchmark, overlap))
        .select("*", match_rank)
        .repartition("key")
    )
    for group_cols, agg_func in (
        (["key", "family", "view"], F.sum),
        (["key", "family"], F.max),
        (["key"], F.sum),
    ):
        matches = matches.groupBy(*group_cols).agg(
            agg_func("n_items").alias("n_items"), F.min("best").alias("best")
        )
    return skew_join(
        docs.select(identity().alias("key")), store(matches, "found"), ["key"], "left"
    ).selectExpr(
        "key.id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item.id AS item_id",
        "-best.lack AS coverage",
        "best.reparameterised AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, unchanged."""
    contaminated_keys = store(
        _matches(docs, index_benchmark(benchmark, overlap)).select("key").distinct(),
        "contaminated",
    )
    keyed_docs = wrap_with_key(docs)
    maybe_contaminated = bloom_might_contain(contaminated_keys, "key")
    false_positives = skew_join(
        keyed_docs.filter(maybe_contaminated), contaminated_keys, ["key"], "left_anti"
    )
    return unwrap(keyed_docs.filter(~maybe_contaminated).union(false_positives))


def index_benchmark(
    benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> BenchmarkIndex:
    items = benchmark.select(
        identity("item_id").alias("key"), text_column().alias("text")
    ).distinct()
    views = store(
        map_batches(items, partial(_build_item_views, overlap), _ITEM_VIEW_SCHEMA),
        "item-views",
    )
    item_windows = views.select("template", inline("windows")).distinct()
    template_counts = item_windows.groupBy(col("window").alias("counted_as")).agg(
        count_distinct("template").alias("sharing")
    )
    item_windows = skew_join(item_windows, template_counts, ["counted_as"]).withColumn(
        "width", lit(overlap.window)
    )
    item_windows = store(
        item_windows.withColumn("rare", col("sharing") <= overlap.max_sharing),
        "item-windows",
    )

    def token_positions_sql(condition: str) -> str:
        return f"array_distinct(flatten(collect_list(sequence(start, start + width - 1)) FILTER (WHERE {condition})))"

    token_coverage = item_windows.groupBy("template").agg(
        *(
            expr(token_positions_sql(condition))
            for condition in ("true", "sharing > 1", "NOT rare")
        )
    )
    slot_pattern = expr(
        "xxhash64(transform(asked, value -> array_position(asked, value)))"
    )
    variants = views.groupBy(
        "template",
        "alone",
        "opening",
        "view",
        "n_tokens",
        "n_words",
        slot_pattern.alias("pattern"),
    )
    variants = variants.agg(
        count("*").alias("n_items"),
        F.min(struct("item", "family", "asked")).alias("least"),
    )
    variants = variants.join(
        token_coverage.toDF("template", "covered", "shared", "common"),
        "template",
        "left",
    ).selectExpr(
        *variants.columns[:-1],
        "least.*",
        "coalesce(covered, array()) AS covered",
        "array_except(sequence(0, n_tokens - 1), coalesce(shared, array())) AS own",
        "array_except(sequence(0, n_tokens - 1), coalesce(common, array())) AS telling",
    )
    variants = store(
        variants.withColumn("whole", ~overlap.is_enough()).drop("covered"), "variants"
    )

    can_match_anywhere = (
        f"n_tokens >= {overlap.shortest_item} AND n_words >= {overlap.fewest_words}"
    )
    whole_template_windows = variants.filter("whole").selectExpr(
        "template",
        f"if({can_match_anywhere}, template, alone) AS window",
        f"if({can_match_anywhere}, opening, NULL) AS opening",
        "0 AS start",
        "n_tokens AS width",
        "filter(sequence(0, n_tokens - 1), place -> asked[place] != 0) AS slots",
        "true AS rare",
        "whole",
    )
    windows = item_windows.drop("sharing").unionByName(
        store(whole_template_windows.distinct(), "wholes"), allowMissingColumns=True
    )
    return BenchmarkIndex(
        windows.fillna({"whole": False}), variants.drop("whole"), overlap
    )


def find_matching_windows(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return matching windows and their slot values per document ``key``, candidate ``template`` and ``shift``."""
    candidate_windows = store(
        _find_candidate_windows(docs, index).distinct(), "suspects"
    )
    rare_matches = skew_join(
        candidate_windows, index.windows.filter("rare"), ["window"]
    )
    rare_matches = rare_matches.withColumn("shift", col("place") - col("start"))
    candidate_alignments = rare_matches.select("key", "template", "shift").distinct()
    expected_windows = skew_join(
        candidate_alignments, index.windows.filter("NOT rare"), ["template"]
    )
    common_matches = expected_windows.withColumn(
        "place", col("start") + col("shift")
    ).join(candidate_windows, ["key", "window", "place"])
    return rare_matches.unionByName(common_matches)


def _matches(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the variants matched by each document ``key``, with their ``coverage`` and ``reparameterised`` flag."""
    grouped_matches = (
        find_matching_windows(docs, index)
        .repartition("key")
        .groupBy("key", "template", "shift")
    )
    alignments = grouped_matches.agg(
        expr(
            "array_distinct(flatten(collect_list(sequence(start, start + width - 1)))) AS tokens"
        ),
        expr(
            "array_distinct(flatten(collect_list(arrays_zip(slots, given)))) AS fills"
        ),
        expr("any(whole) AS whole"),
    )
    slot_bindings = skew_join(alignments, index.variants, ["template"]).withColumns(
        {
            "asked": expr("transform(fills.slots, slot -> asked[slot])"),
            "given": col("fills.given"),
        }
    )

    def count_distinct_elements(array_sql: str) -> Column:
        return size(array_distinct(expr(array_sql)))

    n_value_pairs = count_distinct_elements(
        "zip_with(asked, given, (one, other) -> xxhash64(one, other))"
    )
    n_conflicts = n_value_pairs - least(
        count_distinct_elements("asked"), count_distinct_elements("given")
    )
    consistent_bindings = slot_bindings.filter(
        n_conflicts <= index.overlap.slot_tolerance * size("fills")
    )
    item_coverage = consistent_bindings.groupBy(
        "key", "item", "family", "view", "n_items", "n_tokens"
    ).agg(
        expr("array_distinct(flatten(collect_set(tokens))) AS covered"),
        expr("any(asked != given) AS reparameterised"),
        expr("any(whole) AS whole"),
        *(first(token_col).alias(token_col) for token_col in ("own", "telling")),
    )
    matches = item_coverage.filter(col("whole") | index.overlap.is_enough())
    return matches.withColumn("coverage", size("covered") / col("n_tokens"))


def _build_item_views(overlap: OverlapConfig, batches: Batches) -> Batches:
    """Emit one row per item view that contains a plain word. ``family`` is the hash of the item's full template."""
    for keys, views in _canonicalise_batches(batches):
        family_hashes = views[FULL_TEMPLATE].spans(*views[FULL_TEMPLATE].texts, _WHOLE)
        for view in views:
            starts, ends = view.texts
            n_words = ends - starts - view.slots_within(starts, ends)[1]
            prefix_hashes = view.spans(
                starts, np.minimum(starts + overlap.shortest_item, ends), _OPENING
            )
            columns = [
                keys.take(view.owners[starts]),
                np.full(len(starts), view.view),
                ends - starts,
                n_words,
            ]
            columns += [
                family_hashes,
                view.spans(starts, ends, _WHOLE),
                view.spans(starts, ends, _ALONE),
                prefix_hashes,
            ]
            columns += [
                lists(view.values.view(np.int64), ends - starts),
                _extract_item_windows(view, overlap.window),
            ]
            yield pa.record_batch(columns, schema=_ITEM_VIEW_SCHEMA).filter(n_words > 0)


def _extract_item_windows(view: Tokens, width: int) -> pa.ListArray:
    hashes = view.windows(width, _PART)
    starts = np.arange(len(hashes))
    text_starts, text_ends = view.text_around(starts)
    is_valid = (starts + width <= text_ends) & (
        2 * view.slots_within(starts, starts + width)[1] <= width
    )
    starts = starts[is_valid]
    text_starts = text_starts[is_valid]
    slots, slot_counts = view.slots_within(starts, starts + width)
    slots = lists(
        (slots - text_starts.repeat(slot_counts)).astype(np.int32), slot_counts
    )
    frequency_keys = np.where(
        slot_counts,
        hashes[starts],
        replace(view, view=WORDING).windows(width, _PART)[starts],
    )
    fields = [hashes[starts], frequency_keys, starts - text_starts, slots]
    windows = pa.record_batch(fields, schema=pa.schema(_WINDOW_TYPE)).to_struct_array()
    return lists(
        windows, starts.searchsorted(view.texts[1]) - starts.searchsorted(view.texts[0])
    )


def _find_candidate_windows(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return all document windows that pass the benchmark's Bloom filter, with their positions and slot values."""
    overlap = index.overlap
    benchmark_hashes = index.windows.selectExpr(
        "explode(array_compact(array(window, opening)))"
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(benchmark_hashes)
    )
    # Collects at most two rows per distinct item length.
    template_widths = (
        index.windows.filter("whole")
        .select("width", isnull("opening"))
        .distinct()
        .collect()
    )
    widths = [width for width, standalone in template_widths if not standalone]
    has_standalone = any(standalone for _, standalone in template_widths)

    def iter_candidate_spans(
        view: Tokens, bloom_filter: BloomFilter
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        def filter_spans(
            starts: np.ndarray, ends: np.ndarray, hash_type: int
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            hits = bloom_filter.passing(
                span_hashes := view.spans(starts, ends, hash_type)
            )
            return span_hashes[hits], starts[hits], ends[hits]

        starts = bloom_filter.passing(
            window_hashes := view.windows(overlap.window, _PART)
        )
        starts = starts[starts + overlap.window <= view.text_around(starts)[1]]
        yield window_hashes[starts], starts, starts + overlap.window
        if has_standalone:
            yield filter_spans(*view.texts, _ALONE)
        if widths and len(
            prefix_starts := bloom_filter.passing(
                view.windows(overlap.shortest_item, _OPENING)
            )
        ):
            n_remaining = view.text_around(prefix_starts)[1] - prefix_starts
            yield from (
                filter_spans(
                    prefix_starts[n_remaining >= width],
                    prefix_starts[n_remaining >= width] + width,
                    _WHOLE,
                )
                for width in widths
            )

    def probe_batches(batches: Batches) -> Batches:
        for keys, views in _canonicalise_batches(batches):
            for view in views:
                window_hashes, starts, ends = map(
                    np.concatenate,
                    zip(*iter_candidate_spans(view, broadcast_filter.value)),
                )
                if len(starts):
                    slots, slot_counts = view.slots_within(starts, ends)
                    slot_values = lists(view.values[slots].view(np.int64), slot_counts)
                    positions = starts - view.text_around(starts)[0]
                    yield pa.record_batch(
                        [
                            keys.take(view.owners[starts]),
                            window_hashes,
                            positions,
                            slot_values,
                        ],
                        schema=_CANDIDATE_WINDOW_SCHEMA,
                    )

    return map_batches(
        docs.select(identity().alias("key"), text_column().alias("text")),
        probe_batches,
        _CANDIDATE_WINDOW_SCHEMA,
    )


def _canonicalise_batches(
    batches: Batches,
) -> Iterator[tuple[pa.Array, tuple[Tokens, ...]]]:
    for batch in batches:
        for offset, texts in iter_text_slices(batch["text"]):
            yield batch["key"][offset : offset + len(texts)], canonicalise(texts)
