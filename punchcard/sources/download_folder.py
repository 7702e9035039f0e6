"""Reading a whole download folder: export workbooks and class rosters, in one scan.

Every file is opened once, by the task that lists it, and goes to the decoder
for its kind. A file that can't be decoded gives one row with the error.
"""

from __future__ import annotations

import csv
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.plans.workspace import stored
from punchcard.sources.roster_csv import parse_roster
from punchcard.sources.workbooks import decode_workbook, list_workbooks, workbook_files
from punchcard.workers import ship_by_value

ship_by_value(__name__)

ITEMS_SCHEMA = (
    "source string, cohort string, modified_at timestamp_ntz, row_no int, cells array<string>, merged_up array<int>, error string"
)
UNREADABLE = (zipfile.BadZipFile, ET.ParseError, csv.Error, ValueError, KeyError, IndexError, EOFError)


@dataclass
class FolderContent:
    """Worksheet rows, roster lines and unreadable files (``file``, ``detail``) of a folder."""

    export_rows: DataFrame
    roster_lines: DataFrame
    unreadable: DataFrame


def _decoded(source: str, content: bytes) -> list[tuple[int, list, list]]:
    if source.lower().endswith(".xlsx"):
        return decode_workbook(content)
    return [(line_no, [name, number], []) for line_no, name, number in parse_roster(content)]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in ITEMS_SCHEMA.split(", ")]
    for batch in batches:
        for source, cohort, modified_at, content in batch.itertuples(index=False):
            try:
                rows = [(source, cohort, modified_at, *row, None) for row in _decoded(source, bytes(content))]
            except UNREADABLE as e:
                rows = [(source, cohort, modified_at, None, None, None, f"{type(e).__name__}: {e}")]
            yield pd.DataFrame(rows, columns=names)


def read_download_folder(spark: SparkSession, root: str) -> FolderContent:
    """All ``.xlsx`` and ``.csv`` files below ``root``; ``source`` and ``roster_file`` are relative to it.

    The class of a workbook is the folder below ``exports/``, that of a
    roster the folder below ``rosters/``. What was decoded is stored once,
    since the rows of both kinds are read by several later steps.
    """
    files = list_workbooks(workbook_files(spark, root, "*.{xlsx,csv}"), root)
    items = stored(files.select("source", "cohort", "modified_at", "content").mapInPandas(_decode, ITEMS_SCHEMA))
    readable, is_workbook = items.where("error is null"), F.lower("source").endswith(".xlsx")
    return FolderContent(
        readable.where(is_workbook).drop("error"),
        readable.where(~is_workbook).select(
            F.regexp_extract("source", r"(?:^|/)rosters/([^/]+)/", 1).alias("cohort"),
            F.col("source").alias("roster_file"), F.col("row_no").alias("line_no"),
            F.col("cells")[0].alias("name"), F.col("cells")[1].alias("student_no"),
        ),
        items.where("error is not null").select(F.col("source").alias("file"), F.col("error").alias("detail")),
    )
