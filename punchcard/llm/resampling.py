"""Drawing documents that resemble a target collection, by importance resampling.

Every run of words of a text is hashed to a bucket. A bucket's gain tells how
much more common it is in the target than in the documents, and a document's
weight is the mean gain of its runs, read from one array of gains. Adding
noise of the Gumbel distribution to the weights and taking the highest sums
draws documents without replacement, in proportion to their importance.

The lowest score that is still drawn is found without sorting the documents:
a quantile sketch names two scores between which it should lie, exact counts
outside them confirm that or widen the bracket, and only the scores inside
are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import slices, text_bytes
from punchcard.plans.workspace import stored

#: Words up to this many bytes are hashed together, one byte position at a time; longer ones each for itself.
SHORT_WORD = 48
#: Rank error of the quantile sketch is one in this many rows.
SKETCH_ACCURACY = 10_000

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[:128] = [chr(b).isalnum() for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """The CRC-32 remainder of every byte value."""
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = rest >> np.uint32(1) ^ np.where(rest & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return rest


_CRC = _crc_table()


def _with_byte(state: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _CRC[(state ^ byte) & np.uint32(255)] ^ state >> np.uint32(8)


def _with_words(crc: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values continued by a word each."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, SHORT_WORD + 1), kind="stable")
    state, at, left = ~crc[order], starts[order], lengths[order]
    n_long = int((left > SHORT_WORD).sum())
    short = left[n_long:]
    for place in range(int(short.max(initial=0))):
        going = slice(n_long, n_long + int(np.searchsorted(-short, -place)))
        state[going] = _with_byte(state[going], raw[at[going] + place])
    state = ~state
    for i in range(n_long):
        state[i] = zlib.crc32(raw[at[i] : at[i] + left[i]].tobytes(), int(crc[order[i]]))
    out = np.empty_like(state)
    out[order] = state
    return out


def hashed_runs(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words, the text that each lies in, and each text's number of words.

    A word is a stretch of digits, lower-cased Latin letters and characters
    beyond ASCII. The words of a run are joined by one space.
    """
    raw, bounds = text_bytes(texts)
    raw = _LOWER[raw]
    edges = np.zeros(len(raw) + 1, bool)
    edges[bounds] = True
    inside = np.concatenate(([False], _WORD_BYTES[raw], [False]))
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edges[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edges[1:])) + 1
    of_text = np.searchsorted(bounds, starts, side="right") - 1
    runs, owners = [], []
    crc = np.zeros(len(starts), np.uint32)
    for length in range(1, longest + 1):
        if length > 1:
            whole = of_text[: -(length - 1)] == of_text[length - 1 :]
            going = np.flatnonzero(whole)
            crc[going] = ~_with_byte(~crc[going], np.uint32(32))
        else:
            going = np.arange(len(starts))
        last = going + length - 1
        crc[going] = _with_words(crc[going], raw, starts[last], ends[last])
        runs.append(crc[going])
        owners.append(of_text[going])
    return np.concatenate(runs), np.concatenate(owners), np.bincount(of_text, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``. Only one total per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(hashed_runs(part.column("text"), longest)[0] % buckets, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more common a bucket is in the target, each bucket counted once more."""
    own_total, target_total = float(own.sum() + len(own)), float(target.sum() + len(target))
    ratio = ((t + 1.0) * own_total / ((s + 1.0) * target_total) for s, t in zip(own.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def importance_scores(
    documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: str = "2024"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each row of ``documents``.

    ``weight`` is the mean gain of the text's runs of words, rounded down, and
    0 for a null text or one without words. ``score`` adds noise that depends
    on ``seed`` and ``doc_id`` alone; it is null for a null ``doc_id``.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, owners, words = hashed_runs(part.column("text"), longest)
                features = np.bincount(owners, minlength=part.num_rows)
                total = np.bincount(owners, gains[runs % buckets], part.num_rows).astype(np.int64)
                columns = [words, features, total // np.maximum(features, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def lowest_of_highest(scores: DataFrame, k: int) -> int:
    """The ``k``-th highest value of the whole-number column ``score``, for ``k`` from 1 to the number of rows."""
    rows, margin = scores.count(), 2 / SKETCH_ACCURACY
    while True:
        middle = 1 - k / rows
        wanted = [max(middle - margin, 0.0), min(middle + margin, 1.0)]
        low, high = scores.agg(F.percentile_approx("score", wanted, SKETCH_ACCURACY)).first()[0]
        at_least = F.lit(True) if wanted[0] == 0 else F.col("score") >= low
        above = F.lit(False) if wanted[1] == 1 else F.col("score") > high
        outside = scores.agg(F.count_if(above).alias("above"), F.count_if(at_least).alias("at_least")).first()
        if outside.above < k <= outside.at_least:
            break
        margin *= 4
    inside = scores.where(at_least & ~above).groupBy("score").agg(F.count("*").alias("n"))
    # A row for each whole number between two scores that lie close together, whatever the number of documents.
    reached = F.sum("n").over(Window.orderBy(F.desc("score"))) + outside.above
    return inside.select("score", reached.alias("reached")).where(F.col("reached") >= k).agg(F.max("score")).first()[0]


def importance_draw(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, **scoring
) -> DataFrame:
    """Each document's weight and score, and its ``rank`` among the documents drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down: those of the highest score, and of equal
    ones those of the smaller ``doc_id``. ``rank`` counts from 1 in that order
    and is null for the others.

    Every row gives a row. Null and empty texts have no words; rows with a
    null ``doc_id`` are never drawn; rows that repeat a ``doc_id`` count each
    for itself. Other columns are ignored. Without documents the result is
    empty; with an empty target rare words count most.
    """
    scored = stored(importance_scores(documents, target, **scoring))
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    result = ["doc_id", "n_features", "weight", "score"]
    k = scored.where(fit).count() * percent // 100
    if not k:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    high = fit & (F.col("score") >= lowest_of_highest(scored.where(fit).select("score"), k))
    order = [F.desc("score"), F.asc("doc_id")]
    sorted_parts = stored(scored.where(high).select(*result).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sorted_parts.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    rank = F.col("first") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = sorted_parts.join(firsts, "part").select(*result, rank.alias("rank"))
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.unionByName(scored.where(~high).select(*result, F.lit(None).cast("long").alias("rank")))
