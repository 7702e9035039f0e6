"""Taking in a download folder: clean punches, a clean roster and one quarantine for all that is unusable."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.operators import exports
from punchcard.operators.roster import clean_roster, roster_rejects
from punchcard.plans.workspace import RunFolder
from punchcard.sources.download_folder import FolderContent, read_download_folder


def folder_tables(spark: SparkSession, folder: str) -> RunFolder:
    """Where the tables taken in from ``folder`` are kept: always the same place for the same folder."""
    return RunFolder(spark, "folder_intake", hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16])


def quarantine(content: FolderContent, export_rejects: DataFrame) -> DataFrame:
    """Everything unusable, with its file and, where it has one, its line, column and value."""
    none = F.lit(None)
    files = content.unreadable.select(
        "file", none.cast("int").alias("line"), none.cast("int").alias("col"), none.cast("string").alias("value"),
        F.lit("unreadable").alias("reason"),
    )
    sheets = export_rejects.select(F.col("source").alias("file"), F.col("row_no").alias("line"), "col", "value", "reason")
    lines = roster_rejects(content.roster_lines).select(
        F.col("roster_file").alias("file"), F.col("line_no").alias("line"), none.cast("int").alias("col"),
        none.cast("string").alias("value"), "reason",
    )
    return files.unionByName(sheets).unionByName(lines)


def take_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all workbooks and rosters below ``folder``, store what they hold, and return the quarantine.

    Three tables are written: ``punches`` (the newest export of a class and
    day wins), ``roster`` and ``quarantine``. Each run over a folder replaces
    the tables of the run before, so running twice adds no row twice. An
    unreadable file affects nothing but itself.
    """
    content, run = read_download_folder(spark, folder), folder_tables(spark, folder)
    stages = exports.ingest(content.export_rows)
    run.write("punches", stages.punches.withColumn("punch_date", F.to_date("punch_ts")), partition_by=["punch_date"])
    run.write("roster", clean_roster(content.roster_lines))
    return run.write("quarantine", quarantine(content, stages.rejects))
