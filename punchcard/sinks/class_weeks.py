"""Gathering the rows of one report, which stand together in sorted partitions.

Spark brings the rows of each class and week into one partition and sorts them
there, on disk where memory is short. A task then reads them one report after
the other and holds the rows of one report only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from punchcard.workers import ship_by_value

ship_by_value(__name__)

KEYS = ["cohort", "week_start"]


def sorted_by_class_week(rows: DataFrame, *order: str) -> DataFrame:
    """The rows of each class and week together, in the order of the columns ``order``."""
    return rows.repartition(*KEYS).sortWithinPartitions(*KEYS, *order)


def class_weeks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record batch per class and week from sorted rows whose first two columns are the ``KEYS``."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for key, rows in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                count = sum(1 for _ in rows)
                yield key, batch.slice(start, count)
                start += count

    for _, run in groupby(pieces(), itemgetter(0)):
        yield pa.Table.from_batches([piece for _, piece in run]).combine_chunks().to_batches()[0]
