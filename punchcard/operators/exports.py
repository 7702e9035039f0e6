"""From worksheet rows of the attendance app's exports to clean punches.

An export is a student-by-date matrix: a few preamble rows, a header row
(``姓名`` for the name, ``部门`` for the department, then one label per day),
then one row per student whose cells list the day's clock times, one per
line. Merged name cells leave continuation rows with an empty name, labels
come in several date formats, and a class may download the same days twice.

The steps, each a DataFrame function:

* ``header_columns``: the role of every header cell, and whether a file is
  usable at all (it has a name column).
* ``student_rows``: the rows below the header, with names filled down only
  inside declared vertical merges.
* ``export_cells``: the melt, one row per student row and date column.
* ``winning_files`` / ``latest_cells``: per class folder and day, only the
  newest download counts.
* ``time_tokens`` / ``parsed_punches``: clock times in a cell and their
  timestamps, impossible times rejected.
* ``rejects``: every file, row and token that could not be used.

Windows appear only per file (a worksheet has at most 1,048,576 rows);
everything across files is an aggregate or an equi-join on the file or the
class folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.computed import with_computed
from punchcard.functions.text import clean_cell, clean_text, has_text
from punchcard.functions.timeparts import ntz_at_minute


@dataclass(frozen=True)
class ExportLayout:
    """Where things are in an export: the header row and its fixed labels."""

    header_row: int = 4
    name_label: str = "姓名"
    dept_label: str = "部门"


DEFAULT_LAYOUT = ExportLayout()

# Date labels: y-M-d with a four-digit year, yy-M-d meaning 20yy, or y/M/d;
# whatever follows the date (such as a weekday) is ignored.
DASH_DATE = r"^([0-9]{4}|[0-9]{2})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])"
SLASH_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?![0-9])"
# A clock-time token: a maximal run of digits and colons with a colon between digits.
TOKEN_RUN = r"[0-9:]*[0-9]:[0-9][0-9:]*"
# H:MM or H:MM:SS within one day.
CLOCK_TIME = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?$"


def folder_of(source: Column) -> Column:
    """The class folder of a file: its path before the last '/'."""
    return F.regexp_extract(source, r"^(.*)/[^/]*$", 1)


def label_date(label: Column) -> Column:
    """The date a header label starts with, or null (also for impossible dates)."""

    def build(pattern: str, two_digit_year: bool) -> Column:
        y = F.regexp_extract(label, pattern, 1)
        m = F.regexp_extract(label, pattern, 2)
        d = F.regexp_extract(label, pattern, 3)
        year = F.when(F.length(y) == 2, F.concat(F.lit("20"), y)).otherwise(y) if two_digit_year else y
        text = F.concat_ws("-", year, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        return F.when(F.length(y) > 0, F.try_to_date(text, "yyyy-MM-dd"))

    return F.coalesce(build(DASH_DATE, True), build(SLASH_DATE, False))


def header_columns(rows: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per file and 0-based column of its header row.

    ``role`` is ``name``, ``dept``, ``date`` (with ``study_date``) or
    ``other``; ``accepted`` tells whether the file has a name column.
    """
    header = rows.where(F.col("row_no") == layout.header_row).select(
        "source", "cohort", "modified_at", F.posexplode("cells").alias("col", "raw")
    )
    labelled = with_computed(header, label=clean_text("raw"))
    labelled = with_computed(labelled, study_date=label_date(F.col("label")))
    role = (
        F.when(F.col("label") == layout.name_label, F.lit("name"))
        .when(F.col("label") == layout.dept_label, F.lit("dept"))
        .when(F.col("study_date").isNotNull(), F.lit("date"))
        .otherwise(F.lit("other"))
    )
    labelled = labelled.withColumn("role", role).withColumn(
        "study_date", F.when(F.col("role") == "date", F.col("study_date"))
    )
    # A file has one header row, so the window holds its columns alone.
    name_col = F.min(F.when(F.col("role") == "name", F.col("col"))).over(Window.partitionBy("source"))
    labelled = labelled.where(F.col("source").isNotNull()).withColumn("name_col", name_col)
    return labelled.withColumn("accepted", F.col("name_col").isNotNull()).select(
        "source",
        "cohort",
        "modified_at",
        F.col("col").cast("int").alias("col"),
        "label",
        "role",
        "study_date",
        "accepted",
        "name_col",
    )


def file_layouts(headers: DataFrame) -> DataFrame:
    """One row per accepted file: its name column, its date columns and those of days it was the last to cover.

    A file's date columns are bounded by the worksheet width (16,384), so
    they travel as one array per file.
    """
    dated = F.col("role") == "date"
    accepted = headers.where(F.col("accepted")).withColumn("folder", folder_of(F.col("source")))
    # The files of one class that cover one day.
    same_day = Window.partitionBy("folder", "study_date")
    accepted = accepted.withColumn("winner", F.max(F.when(dated, F.struct("modified_at", "source"))).over(same_day)["source"])
    column = F.struct("col", "study_date")
    return accepted.groupBy("source", "name_col").agg(
        F.array_sort(F.collect_list(F.when(dated, column))).alias("date_cols"),
        F.array_sort(F.collect_list(F.when(dated & (F.col("winner") == F.col("source")), column))).alias("latest_cols"),
    )


def _cleaned_cells(cells: Column) -> Column:
    return F.transform(cells, lambda x: clean_text(x))


def student_rows(rows: DataFrame, headers: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows below the header of accepted files that hold anything, names filled.

    A row whose name is empty and whose ``merged_up`` lists the name column
    continues the merged name cell above and takes that row's (filled) name;
    any other nameless row keeps a null name. The fill is the name of the
    last row at or above that is not such a continuation, found with a
    running ``last`` over the file's rows in order.
    """
    layouts = file_layouts(headers)
    body = rows.where(F.col("row_no") > layout.header_row).join(layouts, "source")
    body = with_computed(body.where(F.exists("cells", has_text)), raw_name=clean_text(F.get("cells", F.col("name_col"))))
    continues = F.col("raw_name").isNull() & F.array_contains(F.col("merged_up"), F.col("name_col"))
    body = body.withColumn("continues", F.coalesce(continues, F.lit(False)))
    w = Window.partitionBy("source").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchor = F.last(F.when(~F.col("continues"), F.struct(F.col("raw_name").alias("n"))), ignorenulls=True).over(w)
    body = body.withColumn("anchor", anchor).withColumn(
        "name", F.when(F.col("continues"), F.col("anchor.n")).otherwise(F.col("raw_name"))
    )
    return body.select(
        "source",
        "row_no",
        "cohort",
        "modified_at",
        "raw_name",
        "name",
        (F.col("raw_name").isNull() & F.col("name").isNotNull()).alias("filled"),
        "cells",
        _cleaned_cells(F.col("cells")).alias("clean"),
        "date_cols",
        "latest_cols",
    )


def export_cells(students: DataFrame, columns: str = "date_cols") -> DataFrame:
    """The melt: one row per named student row and date column of its file."""
    named = students.where(F.col("name").isNotNull())
    melted = named.select(
        "source", "row_no", "cohort", "modified_at", "name", "cells", F.explode(columns).alias("d")
    )
    return with_computed(melted, cell=clean_cell(F.get(F.col("cells"), F.col("d.col")))).select(
        "source",
        "row_no",
        F.col("d.col").alias("col"),
        "cohort",
        "modified_at",
        "name",
        F.col("d.study_date").alias("study_date"),
        "cell",
    )


def winning_files(headers: DataFrame) -> DataFrame:
    """Per class folder and day, the accepted file downloaded last (ties: greatest path)."""
    covered = (
        headers.where(F.col("accepted") & (F.col("role") == "date"))
        .select("source", "modified_at", "study_date")
        .distinct()
        .withColumn("folder", folder_of(F.col("source")))
    )
    return covered.groupBy("folder", "study_date").agg(
        F.max(F.struct("modified_at", "source")).alias("w")
    ).select("folder", "study_date", F.col("w.source").alias("winner"))


def latest_cells(students: DataFrame) -> DataFrame:
    """Cells of the winning file of their folder and day, empty ones included; others are not even melted."""
    return export_cells(students, "latest_cols")


def nonempty(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("cell").isNotNull())


def time_tokens(cells: DataFrame) -> DataFrame:
    """One row per clock-time-like token of a cell, numbered from 1."""
    runs = F.regexp_extract_all(F.col("cell"), F.lit(TOKEN_RUN), F.lit(0))
    return cells.select(
        "source", "row_no", "col", "cohort", "name", "study_date", F.posexplode(runs).alias("pos", "token")
    ).select(
        "source",
        "row_no",
        "col",
        (F.col("pos") + 1).cast("int").alias("seq"),
        "cohort",
        "name",
        "study_date",
        "token",
    )


def parsed_punches(tokens: DataFrame) -> DataFrame:
    """Each token as a punch time, also as the ``minute`` of its day, or ``bad_time``."""
    hour = F.substring_index("token", ":", 1)
    minute = F.substring("token", F.length(hour) + 2, F.lit(2))
    minute = F.when(F.col("token").rlike(CLOCK_TIME), hour.cast("int") * 60 + minute.cast("int"))
    return with_computed(tokens, minute=minute).withColumn("punch_ts", ntz_at_minute("study_date", "minute")).select(
        "source",
        "row_no",
        "col",
        "seq",
        "cohort",
        "name",
        "study_date",
        "token",
        "minute",
        "punch_ts",
        F.when(F.col("minute").isNull(), F.lit("bad_time")).alias("reason"),
    )


def rejects(rows: DataFrame, headers: DataFrame, students: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every file, row and token the export pipeline could not use, with the reason."""
    files = rows.select("source").distinct()
    accepted = headers.where(F.col("accepted")).select("source").distinct()
    no_header = files.join(accepted, "source", "left_anti").select(
        "source",
        F.lit(4).cast("int").alias("row_no"),
        F.lit(None).cast("int").alias("col"),
        F.lit(None).cast("string").alias("value"),
        F.lit("no_header").alias("reason"),
    )
    no_name = students.where(F.col("name").isNull()).select(
        "source",
        "row_no",
        F.lit(None).cast("int").alias("col"),
        F.array_join(F.filter("clean", lambda x: x.isNotNull()), "|").alias("value"),
        F.lit("no_name").alias("reason"),
    )
    bad_time = parsed.where(F.col("reason").isNotNull()).select(
        "source", "row_no", "col", F.col("token").alias("value"), "reason"
    )
    return no_header.unionByName(no_name).unionByName(bad_time)


def punches_from_parsed(parsed: DataFrame) -> DataFrame:
    """One punch per class, cleaned name and minute; the greatest winning file as source."""
    good = parsed.where(F.col("reason").isNull())
    return good.groupBy("cohort", "name", "punch_ts").agg(F.max("source").alias("source"))


@dataclass
class ExportStages:
    """The intermediate tables of one export ingest, for reports that need them."""

    headers: DataFrame
    students: DataFrame
    cells: DataFrame
    winners: DataFrame
    latest: DataFrame
    tokens: DataFrame
    parsed: DataFrame
    rejects: DataFrame
    punches: DataFrame


def ingest(rows: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> ExportStages:
    headers = header_columns(rows, layout)
    students = student_rows(rows, headers, layout)
    cells = export_cells(students)
    winners = winning_files(headers)
    latest = latest_cells(students)
    tokens = time_tokens(nonempty(latest))
    parsed = parsed_punches(tokens)
    return ExportStages(
        headers=headers,
        students=students,
        cells=cells,
        winners=winners,
        latest=latest,
        tokens=tokens,
        parsed=parsed,
        rejects=rejects(rows, headers, students, parsed),
        punches=punches_from_parsed(parsed),
    )
