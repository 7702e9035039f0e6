"""Mixing sources to target weights along a curriculum.

Every source gets a target number of words: its weighted share of the mix, but
never more than a set number of repeats of all it has; what it cannot supply
is shared again by the others. Over the training run a source's weight moves
along a line, its schedule. The integral of the schedule is the source's
cumulative demand for words, and inverting it at the words that lie before a
document gives the point of training at which that document is due. The mix is
the documents sorted by that position.

Running word counts within a source are built from totals of small buckets, so
a source of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.plans.workspace import stored

#: Rows that one task orders at a time.
BUCKET_ROWS = 5_000
#: A document above this part of its source is placed before the others, longest first; the end of a mix then falls between small ones.
LARGE_PART = 200

WORD = r"[^\x20\x09-\x0D]+"

#: Columns that the mix reads, and those that its plan adds.
READ = ("doc_id", "source", "text")
ADDED = ("size", "source_size", "target", "positions", "taken")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, repeats: int = 2
) -> DataFrame:
    """One row per source: ``source_size``, ``source_rows``, ``target`` and the slope of its schedule.

    Sources in code point order, null last, take the ``weights`` in turn. They
    share ``total`` times all words by weight; no target exceeds ``repeats``
    times its source. Heavier sources rise in the course of training and
    lighter ones fall: a slope of 0.5 takes a weight from half to one and a
    half times its mean.
    """
    of_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    mean = sum(weights) / len(weights)
    slope = [max(-1.0, min(1.0, (w - mean) / (2 * max(weights)))) for w in weights]
    # One row per source from here on, so a single ordered window is small.

    def pick(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (turn + 1).cast("int"))

    weighted = of_source.select("*", pick(weights).alias("weight"), pick(slope).alias("slope"))
    most = (F.col("source_size") * repeats).cast("double")
    by_room = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * total
    levels = weighted.withColumn("level", (wanted - full_before) / weight_left).withColumn("room", most / F.col("weight"))
    open_level = F.when(F.col("level") < F.col("room"), F.struct("room", "level"))
    level = F.min(open_level).over(everything)["level"]
    return levels.select(
        "source", "source_size", "source_rows", "slope",
        F.when(level.isNull() | (F.col("room") <= level), most).otherwise(F.col("weight") * level).alias("target"),
    )


def mix_plan(documents: DataFrame, **shares) -> DataFrame:
    """``documents`` with their place in the mix.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source),
    ``taken`` (words the mix takes of this row, repeats counted) and
    ``positions`` (from 0 to 1, one per copy taken). A document is taken whole
    or not at all, so a source's taken words miss its target by at most half
    a document. Rows without words are never taken; null sources form one
    source; equal rows are taken each for itself. Columns of ``documents`` that
    bear one of the added names are replaced; all others are kept.
    """
    own = [c for c in documents.columns if c not in ADDED]
    plan = _planned(_packed(documents.select(*own)), **shares)
    return plan.select(*_unpacked(own), *ADDED)


def _packed(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns that the mix doesn't read put into one, so that no name can clash."""
    return documents.select(*READ, F.struct("doc_id", *[c for c in documents.columns if c not in READ]).alias("_own"))


def _unpacked(columns: list[str]) -> list[Column]:
    return [F.col(c) if c in READ else F.col("_own")[c].alias(c) for c in columns]


def _planned(documents: DataFrame, **shares) -> DataFrame:
    """The rows of ``_packed`` with the columns of ``ADDED``."""
    sized = documents.select("*", word_count("text").alias("size"))
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    targets = stored(source_targets(sized.select("source", "size"), **shares)).withColumnRenamed("source", "_source")
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    draw = F.xxhash64("doc_id", "size")
    buckets = F.ceil(F.col("source_rows") / BUCKET_ROWS)
    large = F.col("size") * LARGE_PART > F.col("source_size")
    key = ["_key", "_bucket"]
    placed = placed.withColumns({
        "_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_bucket": F.when(large, F.lit(-1)).otherwise(F.pmod(draw, buckets)),
    })
    totals = placed.groupBy(*key).agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*key, F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_first"))
    order = Window.partitionBy(*key).orderBy(F.when(large, -F.col("size")), draw, "doc_id")
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    before = placed.withColumn("_within", within).join(starts, key)
    middle = F.col("_first") + F.col("_within") + F.col("size") / 2
    rounds = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(1)).cast("int"))
    demand = F.transform(rounds, lambda i: (i * F.col("source_size") + middle) / F.col("target"))
    due = F.filter(demand, lambda part: part < 1)
    # The demand met by time t is t + slope * (t * t - t), in parts of the target; this is its inverse.
    still = 1 - F.col("slope")

    def position(part: Column) -> Column:
        return 2 * part / (still + F.sqrt(still * still + 4 * F.col("slope") * part))

    positions = F.when((F.col("size") > 0) & (F.col("target") > 0), F.transform(due, position))
    positions = F.coalesce(positions, F.array().cast("array<double>"))
    return before.select(
        *READ, "_own", "size", "source_size", "target", positions.alias("positions")
    ).withColumn("taken", F.col("size") * F.size("positions"))


def mixed(documents: DataFrame, **shares) -> DataFrame:
    """The mix itself: a row of ``documents`` for each copy taken, in the order of training."""
    rows = _planned(_packed(documents), **shares).select(*READ, "_own", F.explode("positions").alias("_position"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(parts, "_position").sortWithinPartitions("_position", "doc_id")
    return in_order.select(*_unpacked(documents.columns))
