"""Removing lines that many sites repeat.

A line that stands on many distinct sites is boilerplate. Each line's spread is
sketched with HyperLogLog: tasks sketch the sites of the lines they read, and
the sketches of a line are merged by aggregation. Lines whose estimate lies
near the threshold are counted exactly, so the outcome never depends on the
sketch's error. One occurrence of each boilerplate line stays, the one in the
smallest document; the others go.

Everything is DataFrame functions; lines travel as 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.plans.workspace import stored

#: Size of a sketch, as the power of two of its registers; its relative error is about 3%.
SKETCH_SIZE = 10
#: Estimates within this part of the threshold are replaced by exact counts: over six standard errors.
NEAR = 0.2


def _placed_lines(documents: DataFrame, site: str) -> DataFrame:
    """Hash, site and place of each line that is not blank."""
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64(site).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("pos", "words"),
    ).withColumn("words", F.trim("words"))
    return lines.where(F.col("words").rlike(r"\S")).select(
        F.xxhash64("words").alias("line"), "site", F.struct("doc_id", "text_hash", "pos").alias("place")
    )


def repeated_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites, each with its ``first`` place."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_SIZE)).alias("sites"), F.min("place").alias("first")
    )
    spread = spread.select("line", "first", F.hll_sketch_estimate("sites").alias("estimate"))
    spread = stored(spread.where(F.col("estimate") >= min_sites * (1 - NEAR)))
    sure = F.col("estimate") > min_sites * (1 + NEAR)
    exact = (
        lines.join(spread.where(~sure).select("line"), "line", "left_semi")
        .select("line", "site").distinct()
        .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites)
    )
    return spread.where(sure).unionByName(spread.where(~sure).join(exact, "line", "left_semi")).select("line", "first")


def remove_boilerplate(documents: DataFrame, min_sites: int = 3, site: str = "source") -> DataFrame:
    """``documents`` without repeated lines, and ``lines_removed``, their number per document.

    Lines are compared without surrounding spaces, however short they
    are; blank ones always stay. A text may become empty but no row is dropped.
    A null text stays null. A null site counts as one site. Rows equal in
    ``doc_id`` and text are treated alike. All other columns
    are kept, but for one named ``lines_removed``, which is replaced.
    """
    columns = [c for c in documents.columns if c != "lines_removed"]
    # Put into one column, so that no name can clash.
    own = F.struct("doc_id", *[c for c in columns if c not in ("doc_id", "text")]).alias("_own")
    lines = _placed_lines(documents, site)
    again = lines.join(repeated_lines(lines, min_sites), "line").where(F.col("place") != F.col("first"))
    drops = again.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set("place.pos")).alias("_drops")
    )
    cut = documents.select("doc_id", own, F.split("text", "\n").alias("_lines"), F.xxhash64("text").alias("_text_hash"))
    joined = cut.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")

    def up_to(end: Column, i: Column) -> Column:
        start = F.coalesce(F.get("_drops", i - 1) + 1, F.lit(0))
        return F.slice("_lines", start + 1, end - start)

    last = F.element_at("_drops", -1) + 1
    tail = F.slice("_lines", last + 1, F.size("_lines") - last)
    kept = F.concat(F.flatten(F.transform("_drops", up_to)), tail)
    text = F.array_join(F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(kept), "\n")
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("_own")[c].alias(c) for c in columns],
        F.coalesce(F.size("_drops"), F.lit(0)).cast("long").alias("lines_removed"),
    )
