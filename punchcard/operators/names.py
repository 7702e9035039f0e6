"""Suggesting the roster student meant by a misspelt name.

Two names are one edit apart (one character inserted, deleted or replaced)
exactly when they share a deletion key: replacing the character at position
``i`` leaves both names equal once that position is deleted, and inserting a
character leaves the longer name equal to the shorter once it is deleted.
Each name is expanded into its few deletion keys and the two sides meet in an
equi-join on class and key, so only names that really are one edit apart are
ever paired; no class is compared name by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deletions(name: Column) -> Column:
    """Array of (position, name with that position deleted)."""
    n = F.length(name)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, n)).alias("rest"),
        ),
    )


def _keys(df: DataFrame, name_col: str, side: str) -> DataFrame:
    """Deletion keys of each name as (kind, pos, text).

    ``S`` keys (position, rest) pair names of equal length that differ in one
    place. ``QLONG`` keys pair a query name one character longer than a
    roster name (query deletions meet the roster name whole); ``RLONG`` keys
    pair the reverse.
    """
    cols = df.columns
    base = df.select(*cols, F.explode(_deletions(F.col(name_col))).alias("d"))
    longer, shorter = ("QLONG", "RLONG") if side == "query" else ("RLONG", "QLONG")
    subst = base.select(*cols, F.lit("S").alias("kind"), F.col("d.pos").alias("pos"), F.col("d.rest").alias("text"))
    dels = base.select(*cols, F.lit(longer).alias("kind"), F.lit(-1).alias("pos"), F.col("d.rest").alias("text"))
    whole = df.select(*cols, F.lit(shorter).alias("kind"), F.lit(-1).alias("pos"), F.col(name_col).alias("text"))
    return subst.unionByName(dels).unionByName(whole)


def near_matches(names: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster students (same class) at edit distance 1 from each name.

    ``names`` holds ``cohort, name``; ``roster`` holds ``cohort, student_no,
    name``. Returns ``cohort, name, student_no, roster_name, candidates``.
    """
    q = _keys(names.select("cohort", "name").distinct(), "name", "query")
    r = _keys(
        roster.select("cohort", "student_no", F.col("name").alias("roster_name")), "roster_name", "roster"
    )
    pairs = (
        q.join(r, ["cohort", "kind", "pos", "text"])
        .select("cohort", "name", "student_no", "roster_name")
        .where(F.col("name") != F.col("roster_name"))
        .where(F.levenshtein("name", "roster_name") == 1)
        .distinct()
    )
    counts = pairs.groupBy("cohort", "name").agg(F.count(F.lit(1)).alias("candidates"))
    return pairs.join(counts, ["cohort", "name"]).select(
        "cohort", "name", "student_no", "roster_name", "candidates"
    )
