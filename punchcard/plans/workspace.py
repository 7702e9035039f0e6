"""Where jobs write their tables, and how a written table becomes visible.

Jobs write into a run folder below the shared folder that the cluster names in
``spark.checkpoint.dir``. Each table is written by Spark into a fresh version
folder; only after that write has committed is a one-row commit record
appended to the run's commit log. Readers resolve a table through the log, so
a table whose write stopped half way is never seen, and a restarted run skips
the tables it already committed. Nothing is ever deleted: a rerun writes a new
version and commits it.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session. Only a local session with none configured
    gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    for value in (
        sc.getConf().get("spark.checkpoint.dir", None),
        spark.conf.get("spark.checkpoint.dir", None),
        sc.getCheckpointDir(),
    ):
        if value:
            return value.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="punchcard-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it as read back.

    It cuts the lineage of steps that later ones read several times, survives
    lost executors, and lets Spark plan the next joins by the real size.
    """
    path = f"{shared_folder(df.sparkSession)}/punchcard-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunFolder:
    """A folder of committed tables for one job run.

    ``run_id`` names the run; starting a job again with the same ``run_id``
    resumes it from the last committed table.
    """

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None, root: str | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        base = (root or f"{shared_folder(spark)}/punchcard-runs").rstrip("/")
        self.path = f"{base}/{job}/{self.run_id}"
        self._committed: dict[str, str] | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{COMMIT_LOG}")
        except AnalysisException:
            return None

    def committed_path(self, name: str) -> str | None:
        """Path of the latest committed version of ``name``, if any.

        The log is read once per ``RunFolder`` (one small row per committed
        table version) and kept up to date by this object's own commits.
        """
        if self._committed is None:
            self._committed = {}
            log = self._log()
            if log is not None:
                latest = log.groupBy("table").agg(
                    F.max(F.struct("committed_at", "version", "path")).alias("last")
                )
                for row in latest.collect():
                    self._committed[row["table"]] = row["last"]["path"]
        return self._committed.get(name)

    def committed_names(self) -> list[str]:
        """Names of all tables committed in this run folder."""
        self.committed_path("")
        return sorted(self._committed or {})

    def read(self, name: str) -> DataFrame | None:
        path = self.committed_path(name)
        if path is None:
            return None
        return self.spark.read.option("basePath", path).parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name``, commit it, and return it as read back.

        Rows of a partitioned table are first brought together by value, so
        the file count follows the data volume per value instead of tasks
        times values; a value with many rows is split over several tasks.
        """
        version = uuid.uuid4().hex
        path = f"{self.path}/{name}/{version}"
        if partition_by:
            writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
        else:
            writer_df = df
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(name, version, path)
        return self._read_back(path, df)

    def _commit(self, name: str, version: str, path: str) -> None:
        record = self.spark.range(1, numPartitions=1).select(
            F.lit(name).alias("table"),
            F.lit(version).alias("version"),
            F.lit(path).alias("path"),
            F.lit(str(datetime.now())).cast("timestamp_ntz").alias("committed_at"),
        )
        record.write.mode("append").parquet(f"{self.path}/{COMMIT_LOG}")
        if self._committed is not None:
            self._committed[name] = path

    def _read_back(self, path: str, like: DataFrame) -> DataFrame:
        """Read a written version with the column order and types of ``like``."""
        back = self.spark.read.option("basePath", path).parquet(path)
        return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])

    def write_once(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Return the committed ``name`` if a previous attempt finished it, else build and write it."""
        done = self.committed_path(name)
        if done is not None:
            return self._read_back(done, build())
        return self.write(name, build(), partition_by)
