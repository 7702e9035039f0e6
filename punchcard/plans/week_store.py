"""A stored table kept week by week, so that new data rewrites only the weeks it touches.

The rows of a week lie in files of their own. Replacing some weeks writes
new files for these alone and then appends to the index which files now hold
them, in one committed write. Readers follow the index: they see all weeks of
a step or none, and a step that stopped half way leaves the table as it was.
Files are never removed or rewritten in place.

The index also records the label of each step, such as the day of a feed
batch, so a job that is started again knows where it stopped. One job at a
time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punchcard.functions.timeparts import week_monday

INDEX_SCHEMA = "step long, label string, week date, path string"


class WeekStore:
    """The table below ``path`` with columns ``schema``; the date column ``day`` tells a row's week."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str = "week_start"):
        self.spark, self.path, self.day = spark, path.rstrip("/"), day
        self.schema = StructType.fromDDL(schema)
        self.step, self.last_label, self.folders = self._read_index()

    def _read_index(self) -> tuple[int, str | None, dict[date, str]]:
        """Last step, its label and the folder of each week that has rows; one row per week is gathered."""
        try:
            index = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")
        except AnalysisException:
            return 0, None, {}
        newest = index.groupBy("week").agg(F.max_by(F.struct("step", "label", "path"), "step").alias("last")).collect()
        last = max((row["last"] for row in newest), key=lambda r: r["step"], default=None)
        folders = {row["week"]: row["last"]["path"] for row in newest if row["week"] and row["last"]["path"]}
        return (0, None, {}) if last is None else (last["step"], last["label"], folders)

    def rows(self, weeks: Iterable[date] | None = None) -> DataFrame:
        """The stored rows, of all weeks or of ``weeks`` alone."""
        folders = [path for week, path in sorted(self.folders.items()) if weeks is None or week in set(weeks)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, weeks: Iterable[date], rows: DataFrame) -> dict[date, str | None]:
        """Write those of ``rows`` that lie in ``weeks`` and return each week's folder, null where it has none.

        The table does not change until the result is committed, so several
        steps may be written at the same time.
        """
        weeks = sorted(set(weeks))
        if not weeks:
            return {}
        version, seen = f"{self.path}/weeks/{uuid.uuid4().hex}", Observation()
        placed = rows.select(*self.schema.names, week_monday(self.day).alias("_week")).where(F.col("_week").isin(weeks))
        placed = placed.observe(seen, *[F.count_if(F.col("_week") == F.lit(w)).alias(w.isoformat()) for w in weeks])
        placed.hint("rebalance", "_week").write.partitionBy("_week").parquet(version)
        return {w: f"{version}/_week={w}" if seen.get[w.isoformat()] else None for w in weeks}

    def write_steps(self, rows: DataFrame, step: str) -> dict[tuple[date, date], str]:
        """Write the weeks of several steps at once and return the folder of each step and week that has rows.

        The date column ``step`` tells a row's step. As with ``write``, the
        table does not change until the steps are committed.
        """
        version = f"{self.path}/weeks/{uuid.uuid4().hex}"
        placed = rows.select(F.col(step).alias("_step"), *self.schema.names, week_monday(self.day).alias("_week"))
        placed.hint("rebalance", "_step", "_week").write.partitionBy("_step", "_week").parquet(version)
        found = self.spark.read.schema("_step date, _week date").parquet(version).distinct().collect()
        return {(s, w): f"{version}/_step={s}/_week={w}" for s, w in found}

    def commit(self, written: dict[date, str | None], label: str | None = None) -> None:
        """Let the written folders hold all rows of their weeks from now on; other weeks keep their files."""
        self.step += 1
        entries = [F.struct(F.lit(w).cast("date").alias("week"), F.lit(f).cast("string").alias("path")) for w, f in (written or {None: None}).items()]
        self.spark.range(1, numPartitions=1).select(
            F.lit(self.step).cast("long").alias("step"), F.lit(label).cast("string").alias("label"), F.inline(F.array(*entries))
        ).write.mode("append").parquet(f"{self.path}/index")
        self.last_label = label
        self.folders = {w: f for w, f in {**self.folders, **written}.items() if f}

    def merge(self, rows: DataFrame, replaced: DataFrame, on: list[str], label: str | None = None) -> None:
        """Put ``rows`` in the place of stored rows whose columns ``on`` appear in ``replaced``.

        ``on`` includes the date column, by which the touched weeks are known.
        """
        weeks = [r[0] for r in replaced.select(week_monday(self.day)).distinct().collect()]
        kept = self.rows(weeks).join(replaced.select(*on).distinct(), on, "left_anti")
        self.commit(self.write(weeks, kept.select(*self.schema.names).unionByName(rows.select(*self.schema.names))), label)
