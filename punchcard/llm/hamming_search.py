"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code has one bit per component: whether it is positive. Codes are
cut into segments of 16 bits, and each block of codes is indexed by the value
of every segment. If two codes differ in fewer than ``segments * (r + 1)``
bits, some segment differs in at most ``r``. So a search looks up all segment
values within radius 0, then 1, and so on, and stops as soon as its k-th best
verified distance lies below that bound: nothing nearer can be missing.

Equal codes are kept once with their smallest ids. Codes and queries are dealt
out in blocks; the best of every pair of blocks are merged by aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.plans.workspace import stored

#: Distinct codes in an index block, and queries that search it at a time.
CODE_BLOCK, QUERY_BLOCK = 50_000, 5_000


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = []
        for vector in batch.column("embedding").to_pylist():
            bits = np.packbits(np.asarray(vector) > 0).tobytes()
            codes.append(bits + b"\0" * (len(bits) % 2))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(codes, pa.binary())], ["vec_id", "code"])


def _segments(column) -> np.ndarray:
    return np.stack([np.frombuffer(c, "<u2") for c in column]) if len(column) else np.zeros((0, 1), np.uint16)


def masks(radius: int) -> np.ndarray:
    """All 16-bit values with exactly ``radius`` bits set."""
    return np.array([sum(1 << i for i in bits) for bits in combinations(range(16), radius)], np.uint16)


class SegmentIndex:
    """Codes, as rows of 16-bit segments, listed by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.concatenate(([0], np.cumsum(np.bincount(column, minlength=1 << 16)))) for column in codes.T]

    def nearest(self, query: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes no farther than the k-th neighbour, each code counting ``weights`` times."""
        seen = np.zeros(len(self.codes), bool)
        rows, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for radius in range(17):
            for s, value in enumerate(query):
                at = value ^ masks_of(radius)
                starts, ends = self.bounds[s][at], self.bounds[s][at.astype(np.int64) + 1]
                sizes = ends - starts
                steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                new = self.order[s][np.repeat(starts, sizes) + steps]
                new = new[~seen[new]]
                seen[new] = True
                rows.append(new)
                far.append(np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64))
            found, distance = np.concatenate(rows), np.concatenate(far)
            covered = len(query) * (radius + 1) - 1
            within = np.cumsum(np.bincount(distance, weights[found], minlength=covered + 1))
            if within[covered] >= k or len(found) == len(self.codes):
                kth = int(np.searchsorted(within, k)) if within[-1] >= k else len(within)
                return found[distance <= kth], distance[distance <= kth]
        raise AssertionError("radius 16 covers every code")


_MASKS: dict[int, np.ndarray] = {}


def masks_of(radius: int) -> np.ndarray:
    if radius not in _MASKS:
        _MASKS[radius] = masks(radius)
    return _MASKS[radius]


def _search(k: int):
    """The best of one block of codes for one block of queries."""

    def run(group: pa.Table) -> pa.Table:
        rows = group.select(["query", "code", "ids"]).to_pylist()
        codes, queries = [r for r in rows if r["query"] is None], [r for r in rows if r["query"] is not None]
        out: list[tuple[int, int, int]] = []
        if codes and queries:
            index = SegmentIndex(_segments([r["code"] for r in codes]))
            weights = np.array([len(r["ids"]) for r in codes], np.int64)
            for asked in queries:
                found, distance = index.nearest(np.frombuffer(asked["code"], "<u2"), weights, k + 1)
                near = sorted((int(d), i) for row, d in zip(found, distance, strict=True) for i in codes[row]["ids"])
                # The query itself may be among them.
                out += [(asked["query"], i, d) for d, i in near[: k + 1] if i != asked["query"]]
        query, neighbour, distance = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({
            "vec_id": pa.array(query, pa.int64()), "neighbour_id": pa.array(neighbour, pa.int64()), "distance": pa.array(distance, pa.int64())
        })

    return run


def nearest_codes(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` for every row of ``queries``, by Hamming distance of their codes.

    Both have ``vec_id`` and ``embedding``. Returns ``vec_id`` (of the query),
    ``rank`` from 1, ``neighbour_id`` and ``distance``. Equal distances are
    ranked by id; a vector is not its own neighbour. The result is exact. Null
    or empty vectors, vectors with a null, NaN or infinity and rows with a
    null id take no part; vectors are compared with those of equal length
    only. Repeated ids count once. Other columns are ignored.
    """
    index, asked = (_coded(rows) for rows in (embeddings, queries))
    ids = F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1)
    few = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64))).groupBy("code", "part").agg(ids.alias("ids"))
    codes = stored(
        few.groupBy("code").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
    )
    asked = stored(asked.dropDuplicates(["vec_id"]))
    code_blocks, query_blocks = -(-codes.count() // CODE_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    code_side = codes.select(
        F.pmod(F.xxhash64("code"), F.lit(code_blocks)).cast("int").alias("codes"), every(query_blocks).alias("asked"),
        F.length("code").alias("width"), F.lit(None).cast("long").alias("query"), "code", "ids",
    )
    query_side = asked.select(
        every(code_blocks).alias("codes"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("asked"),
        F.length("code").alias("width"), F.col("vec_id").alias("query"), "code", F.array().cast("array<long>").alias("ids"),
    )
    best = code_side.unionByName(query_side).groupBy("codes", "asked", "width").applyInArrow(
        _search(k), "vec_id long, neighbour_id long, distance long"
    )
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbour_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("vec_id", "rank", "neighbour_id", "distance")


def _coded(rows: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(sound).mapInArrow(
        _codes, "vec_id long, code binary"
    )
