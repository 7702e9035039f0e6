"""Near-duplicate embeddings by a pivot-permutation index.

Reference vectors, the pivots, are drawn from the data and kept apart: a drawn
vector close to an earlier pivot is skipped, so a large group of near copies
does not take many pivots that its members would then name at random. Every
vector is described by its nearest pivots. Vectors near each other name mostly
the same ones, so two vectors of a label that share at least two pivots are
candidates. They are retrieved on ids alone, from one inverted list for each
pair of pivots. Only lists with several vectors then get the vectors
themselves, to verify the cosine in double precision.

The number of pivots grows with the data, so lists stay short, and no vector
travels to more lists than it has pairs of pivots. Equal vectors are one class
with a count, so thousands of copies cost as much as one. A long list, as a
large group of near copies makes it, is cut into blocks that meet two at a
time. What comes back is a link count and a group id per vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.graph import linked_groups
from punchcard.plans.workspace import stored

#: Fewest and most pivots, pivots for each square root of the number of vectors, and pivots that describe a vector.
FEWEST, MOST, PIVOT_GROWTH, NAMED = 128, 4_096, 4, 6
#: Cosine to an earlier pivot from which a drawn vector is skipped, and the vectors drawn: at least, and for each pivot wanted.
APART, FEWEST_DRAWS, DRAWS = 0.8, 2_048, 4
#: Vectors of one inverted list that are compared at a time, list entries in a task's group, and cosines held at a time.
BLOCK, GROUP, COSINES = 1_000, 20_000, 2_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if not len(column):
        return np.zeros((0, 1))
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _kept_apart(drawn: np.ndarray, pivots: int) -> np.ndarray:
    """The first ``pivots`` of the drawn vectors that are not close to one before them."""
    kept, n = np.empty((min(pivots, len(drawn)), drawn.shape[1])), 0
    for vector in drawn:
        if n == len(kept):
            break
        if not (kept[:n] @ vector >= APART).any():
            kept[n] = vector
            n += 1
    return kept[:n]


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.astype(np.int32).ravel()))


def _described(references: np.ndarray, named: int):
    """For each vector its nearest pivots in order of their numbers, and a number for each pair of them."""
    named = min(named, len(references))
    one, other = np.triu_indices(named, 1) if named > 1 else (np.array([0]), np.array([0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argsort(-(_unit(_matrix(batch.column("embedding"))) @ references.T), axis=1, kind="stable")[:, :named]
            near.sort(axis=1)
            pairs = near[:, one] * len(references) + near[:, other]
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(near), _lists(pairs)], [*batch.schema.names, "pivots", "pairs"])

    return run


def _verified(cosine: float, n_pivots: int):
    """Links within each list of a group: per vector how many, and the smallest id it hangs together with.

    Lists of equal length are compared together. A pair of vectors that meets
    in several lists is counted only in the first, that of the two lowest
    pivots it shares.
    """

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("list").combine_chunks()
        ids, copies, side, across, pair = (group.column(c).to_numpy() for c in ("vec_id", "copies", "side", "across", "pair"))
        vectors, pivots = _unit(_matrix(group.column("embedding"))), _matrix(group.column("pivots")).astype(np.int16)
        _, starts, lengths = np.unique(group.column("list").to_numpy(), return_index=True, return_counts=True)
        found: list[tuple[np.ndarray, ...]] = []
        for length in np.unique(lengths[lengths > 1]):
            of_length, step = starts[lengths == length], max(1, COSINES // int(length) ** 2)
            for first in range(0, len(of_length), step):
                at = of_length[first : first + step, None] + np.arange(length)
                linked = vectors[at] @ vectors[at].transpose(0, 2, 1) >= cosine
                linked &= (side[at][:, :, None] != side[at][:, None, :]) | ~across[at][:, :, None]
                linked[:, np.arange(length), np.arange(length)] = False
                if not linked.any():
                    continue
                low, now = None, ids[at]
                while low is None or (now != low).any():
                    low = now
                    now = np.minimum(low, np.where(linked, low[:, None, :], np.iinfo(np.int64).max).min(axis=2))
                lower, upper = (x[:, :, None] for x in np.divmod(pair[at], n_pivots))
                earlier = (pivots[at] < upper) & (pivots[at] != lower)
                ours, theirs = np.where(earlier, pivots[at], -1), np.where(earlier, pivots[at], -2)
                hit = linked.any(axis=2)
                for a in range(pivots.shape[1]):
                    for b in range(pivots.shape[1]):
                        linked &= ours[:, :, a, None] != theirs[:, None, :, b]
                counts = (linked @ copies[at][:, :, None])[:, :, 0]
                found.append((ids[at][hit], counts[hit], low[hit]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "links", "low"), (c.astype(np.int64) for c in columns), strict=True)))

    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.93, named: int = NAMED) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Two vectors with the same ``label`` are linked if their cosine is at least
    ``cosine``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest ``vec_id`` reachable over them, and ``kept`` marks that vector.

    Vectors that are null, empty or all zero, hold a null, NaN or infinity, or
    have a null label are linked with nothing. Vectors of different length are
    never linked. Rows with a null ``vec_id`` are left out; rows repeating a
    ``vec_id`` count as vectors of their own. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").where("vec_id is not null")
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & whole & F.exists("embedding", lambda x: x != 0)
    sound = rows.where(F.coalesce(usable, F.lit(False)))
    same = ["label", "embedding"]
    classes = stored(sound.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    sizes = classes.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("vectors")).collect()
    links = embeddings.sparkSession.createDataFrame([], "vec_id long, links long, low long")
    for length, vectors in sizes:
        links = links.unionByName(_links(classes.where(F.size("embedding") == length), vectors, cosine, named))
    links = stored(links)
    groups = linked_groups(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_class = (
        classes.join(counted, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )
    linked = sound.join(of_class, same).select("vec_id", "n_links", "component")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    return linked.unionByName(alone).select(
        "vec_id", "n_links", F.col("component").alias("component_id"), (F.col("component") == F.col("vec_id")).alias("kept")
    )


def _links(classes: DataFrame, vectors: int, cosine: float, named: int) -> DataFrame:
    """Links among the ``vectors`` rows of ``classes``, which are of one length."""
    pivots = min(max(FEWEST, int(PIVOT_GROWTH * vectors**0.5)), MOST)
    draws = max(FEWEST_DRAWS, DRAWS * pivots)
    drawn = classes.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(draws).select("embedding").toArrow()
    references = _kept_apart(_unit(_matrix(drawn.column("embedding"))), pivots)
    marked = classes.select("*", F.xxhash64("label", "embedding").alias("mark"))  # tells vectors with a repeated id apart
    numbers = F.array(F.lit(0))
    described = stored(
        marked.mapInArrow(_described(references, named), marked.select("*", numbers.alias("pivots"), numbers.alias("pairs")).schema)
    )
    entries = described.select("label", "vec_id", "mark", F.explode("pairs").alias("pair"))
    several = stored(
        entries.groupBy("label", "pair").agg(F.count("*").alias("n")).where("n > 1")
        .select("label", "pair", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    groups = -(-(several.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // GROUP) or 1
    low, high = F.least("side", "other"), F.greatest("side", "other")
    placed = (
        entries.join(several, ["label", "pair"])
        .withColumn("side", F.pmod(F.xxhash64("vec_id", "mark"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("vec_id", "mark", "pair", "side", (low != high).alias("across"), F.xxhash64("label", "pair", low, high).alias("list"))
    )
    return (
        placed.join(described.select("vec_id", "mark", "copies", "embedding", "pivots"), ["vec_id", "mark"])
        .groupBy(F.pmod("list", F.lit(groups)).alias("group"))
        .applyInArrow(_verified(cosine, len(references)), "vec_id long, links long, low long")
    )
