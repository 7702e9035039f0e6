"""Packing token ids into training sequences of one fixed length, by concatenating and cutting.

The texts are tokenized once, in the tasks that read them, into a stored
table. Each part of the input knows its total; sums over the parts before it
give every part, and so every document, its place in one long run of ids. The
run is cut into windows of the sequence length. Nothing is sorted or shuffled:
only one total per part is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import slices
from punchcard.llm.tokenizing import text_encoder
from punchcard.plans.workspace import stored

#: Texts that a task hands to its worker at once. Whole texts are long: thousands at once would fill an executor.
ROWS_AT_ONCE = 1000


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Within the block, jobs that run send at most ``most`` rows at once to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _tokenized(tokenizer_file: str, end_id: int):
    """Per document: its part, the ids of the part before it, their number and the ids, end id included.

    Ids below 65,536 are stored in two bytes each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer_file), {}
        narrow = max(encoder.library.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16
        here = f"{TaskContext.get().partitionId():010d}"
        for batch in batches:
            for part in slices(batch):
                names, starts, counts, packed = [], [], [], []
                for text, name in zip(part.column("text"), part.column("part").to_pylist(), strict=True):
                    ids = encoder.ids(text.as_py())
                    ids.append(end_id)
                    names.append(name or here)
                    starts.append(before.get(names[-1], 0))
                    counts.append(len(ids))
                    before[names[-1]] = starts[-1] + len(ids)
                    packed.append(np.array(ids, "<u2" if narrow else "<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(names), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                        pa.array(np.full(len(names), 2 if narrow else 4), pa.int32()), pa.array(packed, pa.binary()),
                    ],
                    ["doc_id", "part", "start", "doc_tokens", "width", "ids"],
                )

    return run


def _cut(length: int):
    """The pieces of each document: one for every window its ids reach into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows, starts, lengths, places, ids = [], [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("place", "width"))
            for row, (place, width, own) in enumerate(zip(*columns, batch.column("ids"), strict=True)):
                own = np.frombuffer(own.as_buffer(), f"<u{width}")
                at = 0
                while at < len(own):
                    n = min(len(own) - at, length - (place + at) % length)
                    rows.append(row)
                    starts.append(at)
                    lengths.append(n)
                    places.append(place + at)
                    ids.append(own[at : at + n].astype("<u4").tobytes())
                    at += n
            places = np.array(places, np.int64)
            picked = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(picked), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                    batch.column("doc_tokens").take(picked), pa.array(places // length), pa.array(places % length), pa.array(ids, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, part: Column | None = None) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` ids; only the last sequence may be shorter.

    Each document's ids are followed by ``end_id``. A row is one piece:
    ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    ``part`` names the stretch of the input that a row was read with, such as
    a file and its block, and sets the order of the stretches; rows of one
    stretch must be read together. By default stretches are Spark's partitions.

    A null or empty text packs as its end id alone. Repeated rows and null ids
    are packed each for itself. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", (F.lit(None) if part is None else part).cast("string").alias("part"))
    schema = f"doc_id {kind}, part string, start long, doc_tokens long, width int, ids binary"
    with arrow_rows(documents.sparkSession, ROWS_AT_ONCE):
        tokens = stored(rows.mapInArrow(_tokenized(tokenizer_file, end_id), schema))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    # One row of about a hundred bytes per stretch of the input, far below what a broadcast may hold.
    placed = tokens.join(F.broadcast(places), "part").select(
        "doc_id", "doc_tokens", "width", "ids", (F.col("first") + F.col("start")).alias("place")
    )
    return placed.mapInArrow(
        _cut(length),
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
