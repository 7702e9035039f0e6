"""Reading class roster CSV files from a folder tree.

Users keep rosters as CSV files with a header line naming the two columns,
``姓名`` (name) and ``学号`` (student number), in either order. A multi-file
CSV scan binds columns by position, so a file whose header is reversed would
silently swap names and numbers; and line numbers are needed to report bad
lines. Each file is therefore listed by ``binaryFile`` and parsed by one task
with the standard ``csv`` module, using its own header. Fields stay text,
keeping leading zeros. The class is the folder directly below ``rosters/``.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.workers import ship_by_value

ship_by_value(__name__)

NAME_HEADER = "姓名"
NUMBER_HEADER = "学号"
LINES_SCHEMA = "roster_file string, line_no int, name string, student_no string, error string"


def parse_roster(content: bytes) -> list[tuple[int, str | None, str | None]]:
    """(line_no, name, student_no) of each data line; raises ValueError on a bad header."""
    text = content.decode("utf-8-sig")
    reader = csv.reader(io.StringIO(text, newline=""))
    out = []
    order = None
    for row in reader:
        line_no = reader.line_num
        if order is None:
            header = [h.strip().lstrip("﻿") for h in row]
            if header[:2] == [NAME_HEADER, NUMBER_HEADER]:
                order = (0, 1)
            elif header[:2] == [NUMBER_HEADER, NAME_HEADER]:
                order = (1, 0)
            else:
                raise ValueError("header names neither 姓名,学号 nor 学号,姓名")
            continue
        if not row:
            continue
        fields = row + [""] * (2 - len(row))
        name, number = fields[order[0]], fields[order[1]]
        out.append((line_no, name if name != "" else None, number if number != "" else None))
    if order is None:
        raise ValueError("empty file")
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["source"], batch["content"]):
            try:
                for line_no, name, number in parse_roster(bytes(content)):
                    out.append((path, line_no, name, number, None))
            except (UnicodeDecodeError, ValueError, csv.Error) as e:
                out.append((path, None, None, None, f"{type(e).__name__}: {e}"))
        yield pd.DataFrame(out, columns=["roster_file", "line_no", "name", "student_no", "error"])


def read_rosters(spark: SparkSession, root: str, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Roster lines below ``root`` and the files that could not be read.

    Lines: ``cohort, roster_file, line_no, name, student_no`` with
    ``roster_file`` relative to ``root``.
    """
    root = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    path = F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B"))
    rel = F.regexp_extract(path, r"^(?:file:)?/*" + re.escape(root.lstrip("/")) + r"/(.*)$", 1)
    parsed = files.select(rel.alias("source"), "content").mapInPandas(_parse_batches, LINES_SCHEMA)
    lines = parsed.where(F.col("error").isNull()).select(
        F.regexp_extract("roster_file", r"(?:^|/)rosters/([^/]+)/", 1).alias("cohort"),
        "roster_file",
        "line_no",
        "name",
        "student_no",
    )
    unreadable = parsed.where(F.col("error").isNotNull()).select(
        "roster_file", F.lit("unreadable").alias("reason"), F.col("error").alias("detail")
    )
    return lines, unreadable
