"""Score and rank collocations: frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    call_function,
    col,
    desc,
    expr,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
)

from candlemill.llm.frames import store
from candlemill.llm.phrases import PhraseCounts
from candlemill.operators.skew import skew_join


def score_collocations(
    counts: PhraseCounts, subsumption_percent: int = 80
) -> DataFrame:
    """Score multi-word phrases, returning ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase count and ``n`` the language total. Each two-way split has left and right counts ``l`` and ``r``.
    The score is the minimum Dice coefficient 2a / (l + r) over all splits, in integer millionths, with ties going to the
    first split. A phrase is excluded if a single longer phrase accounts for at least ``subsumption_percent`` of its
    occurrences, even if that longer phrase is also excluded.
    """
    phrases = counts.phrases.selectExpr("*", "size(words) AS size").filter("size > 1")
    subphrases = phrases.filter("size > 2").selectExpr(
        "*", "explode(sequence(2, size - 1)) AS length"
    )
    subphrases = subphrases.selectExpr(
        "*", "explode(sequence(1, size - length + 1)) AS start"
    )
    subphrases = subphrases.groupBy(
        expr("array_join(slice(words, start, length), ' ') AS phrase"), "lang"
    )
    phrases_with_text = phrases.withColumn("phrase", array_join("words", " "))
    candidates = phrases_with_text.join(
        subphrases.agg(F.max("count").alias("longer")), ["phrase", "lang"], "left"
    )
    phrase_count = _to_decimal(col("count"))
    candidates = candidates.filter(
        isnull("longer")
        | (100 * _to_decimal(col("longer")) < subsumption_percent * phrase_count)
    )

    def score_split(left_count: Column, split_index: Column) -> Column:
        right_count = col("tails")[split_index]
        score = call_function(
            "div",
            2_000_000 * phrase_count,
            _to_decimal(left_count) + _to_decimal(right_count),
        )
        return struct(
            score.alias("score"),
            split_index.alias("cut"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    scored = skew_join(candidates, counts.totals, ["lang"])
    scored = scored.withColumn("weakest", array_min(transform("heads", score_split)))
    return scored.selectExpr(
        "lang", "phrase", "count AS a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, by descending score and count, then UTF-8 bytes.

    A global sort avoids sending a whole language to one task. A phrase's rank is its position within its language
    in its partition, plus the number of phrases of that language in preceding partitions.
    """
    sorted_df = store(scored, "collocations").orderBy(
        "lang", desc("score"), desc("a"), "phrase"
    )
    indexed = sorted_df.withColumns(
        {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    indexed = store(indexed, "sorted-collocations")
    partition_stats = indexed.groupBy("lang", "part").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    rank_offset = F.sum("size").over(Window.partitionBy("lang").orderBy("part")) - col(
        "size"
    )
    top_partitions = partition_stats.withColumn("before", rank_offset).filter(
        col("before") < top
    )
    ranked = indexed.join(top_partitions, ["lang", "part"]).withColumn(
        "rank", expr("before + serial - first + 1")
    )
    return ranked.filter(col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20, 0)")
