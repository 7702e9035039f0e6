"""Near-duplicate texts: MinHash with tensored tables, verified on full shingle sets.

A text's set holds its distinct runs of ``shingle_words`` words. Two texts are
linked when the Jaccard similarity of their sets is at least ``percent`` / 100.

* **Tensored tables.** Instead of computing fresh minhashes for every hash
  table, two small collections of keys are made, and each pair of a key from
  the first and a key from the second forms one table: 9 + 9 keys give 81
  tables. A pair of texts at similarity 0.8 meets in one with probability
  0.997. A text can only meet another in a table when both of the table's
  keys are shared, so texts with no shared key leave before tables are formed.
* **Equal sets** are one class with its smallest id from the start, so
  thousands of copies cost as much as one text.
* **Meeting places.** A few pivots are drawn from each table's texts. Every
  pivot near a text is a home of it, so texts that met in a table also meet at
  the table's pivots near both.
* **Comparing full sets.** Each text is first compared with two pivots, the
  nearest and the one that most of its family shares; this links most members
  of a family. After that, full sets travel only to places
  whose texts are still in several groups, and there the texts of the largest
  group are compared with the others alone. Homes that overlap are one place if
  that saves copies. Texts are compared through an inverted index of their
  shingles, in blocks, and every pair of blocks is a task of its own. Only a
  group id per text leaves a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import hashed_words, mix, slices
from punchcard.operators.graph import linked_groups
from punchcard.plans.workspace import stored

#: Keys in each of the two collections, and minhashes combined into a key.
KEYS, HASHES_PER_KEY = 9, 3
#: Pivots drawn from each table, and texts of a home in a block.
PIVOTS, BLOCK = 3, 400
#: Sketches hold four bits of every minhash. At a similarity of 0.8 two of them differ in 22 bits on average; a text
#: that differs from another in more than this, 4.5 standard deviations beyond, is not compared with it.
SKETCH_BITS = 52

_RNG = np.random.default_rng(81)
_ORDERS = _RNG.integers(0, 2**63, size=2 * KEYS * HASHES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RNG.integers(0, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


SKETCH = ["s0", "s1", "s2", "s3"]
#: What is known of a text beside its id.
TRAITS = ["n_shingles", *SKETCH]


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, and the offsets of each text's runs.

    A text with fewer words has its whole sequence as its one run.
    """
    hashed, bounds = hashed_words(texts)
    lengths = np.diff(bounds)
    counts = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    offsets = np.concatenate(([0], np.cumsum(counts)))
    places = np.resize(_PLACES, words) * (2 * (np.arange(words, dtype=np.uint64) // np.uint64(len(_PLACES))) + np.uint64(1))
    out = np.empty(offsets[-1], np.uint64)
    if len(hashed) >= words:
        runs = sum(hashed[i : len(hashed) - words + 1 + i] * places[i] for i in range(words))
        left_in_text = np.repeat(bounds[1:], lengths) - np.arange(len(hashed))
        whole = left_in_text[: len(runs)] >= words
        out[np.repeat(lengths >= words, counts)] = runs[whole]
    for i in np.flatnonzero((lengths > 0) & (lengths < words)):
        own = hashed[bounds[i] : bounds[i + 1]]
        out[offsets[i]] = np.append(own * places[: len(own)], np.uint64(len(own))).sum(dtype=np.uint64)
    return mix(out), offsets


def _signatures(words: int):
    """Per text: set size, a fingerprint of the set, and the keys of both collections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, offsets = shingles(part.column("text"), words)
                sizes, sums, mixes = [], [], []
                for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                    own = np.unique(found[start:end])
                    sizes.append(len(own))
                    sums.append(own.sum(dtype=np.uint64))
                    mixes.append(np.bitwise_xor.reduce(mix(own)))
                filled = np.flatnonzero(np.diff(offsets))
                keys = np.zeros((part.num_rows, 2 * KEYS), np.uint64)
                sketch = np.zeros((part.num_rows, 4), np.uint64)
                if len(filled):
                    starts = offsets[:-1][filled]
                    for i, order in enumerate(_ORDERS):
                        low = np.minimum.reduceat(found * order, starts)
                        keys[filled, i // HASHES_PER_KEY] += low * _PLACES[i % HASHES_PER_KEY]
                        sketch[filled, i % 4] = sketch[filled, i % 4] << np.uint64(4) | low & np.uint64(15)
                flat = pa.array(mix(keys).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        pa.array(np.array(mixes, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * 2 * KEYS, pa.int32()), flat),
                        *map(pa.array, sketch.view(np.int64).T),
                    ],
                    ["doc_id", "n_shingles", "set_sum", "set_mix", "keys", *SKETCH],
                )

    return run


def _sets(words: int):
    """Per text: its sorted distinct shingle hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, offsets = shingles(part.column("text"), words)
                own = [np.unique(found[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "hashes"])

    return run


def _joined(percent: int):
    """Which texts of a group hang together: each linked text with the smallest id that it reaches within the group."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, side = group.column("doc_id").to_numpy(), group.column("side").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("hashes")]
        sizes = np.array([len(x) for x in sets])
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        holders = owner[order]
        edges = np.flatnonzero(np.concatenate(([True], every[order][1:] != every[order][:-1], [True])))
        run_of = np.empty(len(every), np.int64)
        run_of[order] = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        crossing = group.column("low")[0].as_py() != group.column("high")[0].as_py()
        linked = np.zeros((len(ids), len(ids)), bool)
        few = side == (side.min() if (side == side.min()).sum() * 2 <= len(side) else side.max())
        for i in np.flatnonzero(few) if crossing else range(len(ids)):
            runs = run_of[bounds[i] : bounds[i + 1]]
            starts, counts = edges[runs], edges[runs + 1] - edges[runs]
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            shared = np.bincount(holders[np.repeat(starts, counts) + steps], minlength=len(ids))
            linked[i] = shared * 100 >= (sizes[i] + sizes - shared) * percent
            if crossing:
                linked[i] &= side != side[i]
                linked[:, i] |= linked[i]
        low, now = None, ids.copy()
        while low is None or (now != low).any():
            low = now
            now = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        hit = low != ids
        return pa.table({"a": ids[hit], "b": low[hit]})

    return run


def _differing_bits(x: str, y: str) -> Column:
    """Bits in which the sketches of two texts differ, given by columns with their traits."""
    return sum(F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in SKETCH)


def _may_be_near(x: str, y: str, percent: int) -> Column:
    """Whether two texts, given by columns with their traits, can be similar enough by size and sketch."""
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (_differing_bits(x, y) <= SKETCH_BITS)


def _tables(classes: DataFrame) -> DataFrame:
    """One row per table and class that may meet another there: ``bucket``, ``doc_id`` and ``traits``."""
    keys = classes.select("doc_id", F.posexplode("keys").alias("place", "key"))
    shared = keys.groupBy("place", "key").agg(F.count("*").alias("texts")).where("texts > 1").select("place", "key")
    own = F.struct("place", "key")
    sides = (
        keys.join(shared, ["place", "key"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("place") < KEYS, own)).alias("first"),
            F.collect_list(F.when(F.col("place") >= KEYS, own)).alias("second"),
        )
    )
    traits = classes.select("doc_id", F.struct(*TRAITS).alias("traits"))
    first = sides.join(traits, "doc_id").select("doc_id", "traits", "second", F.explode("first").alias("x"))
    return first.select("doc_id", "traits", "x", F.explode("second").alias("y")).select(
        F.xxhash64("x", "y").alias("bucket"), "doc_id", "traits"
    )


def _beside_pivots(first: DataFrame) -> DataFrame:
    """Places where each text meets its home's pivot alone: the pivot is side 0, and the texts are cut into blocks."""
    sizes = first.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    side = (F.pmod(F.xxhash64("doc_id"), F.col("blocks")) + 1).cast("int")
    members = first.join(sizes, "home").select("doc_id", "home", side.alias("side"), F.lit(0).alias("other"))
    pivots = sizes.select(
        F.col("home").alias("doc_id"), "home", F.lit(0).alias("side"), F.explode(F.sequence(F.lit(1), "blocks")).alias("other")
    )
    return stored(members.unionByName(pivots))


def _places(homes: DataFrame) -> DataFrame:
    """Where texts meet: at each home, or at one place for all homes that hang together if it needs fewer copies of texts."""
    places = linked_groups(homes.select(F.col("doc_id").alias("a"), F.col("home").alias("b"))).toDF("doc_id", "place")
    placed = stored(homes.select("doc_id", "home").join(places, "doc_id"))
    all_copies = F.col("n") * F.ceil(F.col("n") / BLOCK)
    by_home = placed.groupBy("place", "home").agg(F.count("*").alias("n"))
    copies = by_home.groupBy("place").agg(F.sum(all_copies).alias("copies"))
    joined = places.groupBy("place").agg(F.count("*").alias("n")).join(copies, "place").where(all_copies <= F.col("copies")).select("place")
    return placed.join(joined, "place", "left_anti").select("doc_id", "home").unionByName(
        places.join(joined, "place", "left_semi").select("doc_id", F.col("place").alias("home"))
    )


def _across_groups(homes: DataFrame, groups: DataFrame) -> DataFrame:
    """Places where the texts of a home meet those that are not in their group yet.

    The blocks of the home's largest group come first and meet only the blocks
    of the other texts, which meet each other too. A home with one group has none.
    """
    grouped = homes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "home", F.coalesce("component", "doc_id").alias("component")
    )
    parts = grouped.groupBy("home", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("home").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
    sizes = sizes.where(F.col("n") > F.col("largest.n")).select(
        "home", F.col("largest.component").alias("largest"), F.ceil(F.col("largest.n") / BLOCK).cast("int").alias("of_largest"),
        F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).cast("int").alias("of_others"),
    )
    inside, draw = F.col("component") == F.col("largest"), F.xxhash64("doc_id")
    side = F.when(inside, F.pmod(draw, F.col("of_largest"))).otherwise(F.col("of_largest") + F.pmod(draw, F.col("of_others")))
    others = F.sequence(F.when(inside, F.col("of_largest")).otherwise(0), F.col("of_largest") + F.col("of_others") - 1)
    return grouped.join(sizes, "home").select("doc_id", "home", side.cast("int").alias("side"), F.explode(others).alias("other"))


def _compared(texts: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the linked texts of each place."""
    sets = texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, hashes binary")
    groups = placed.join(sets.dropDuplicates(["doc_id"]), "doc_id").select(
        "home", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "doc_id", "hashes"
    )
    return groups.groupBy("home", "low", "high").applyInArrow(_joined(percent), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks that document. A null text, or one without a word, has size
    0 and is linked with nothing, not even another such text. Equal texts are
    always linked. Rows with a null ``doc_id`` are left out; rows that repeat
    a ``doc_id`` give a row each. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    signed = stored(
        texts.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, n_shingles long, set_sum long, set_mix long, keys array<long>, s0 long, s1 long, s2 long, s3 long",
        )
    )
    same_set = ["n_shingles", "set_sum", "set_mix"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("doc_id"))
    one_each = signed.join(classes, [*same_set, "doc_id"], "left_semi").dropDuplicates(["doc_id"])

    tables = _tables(one_each)
    text = F.struct("doc_id", "traits")
    drawn = [F.min(F.struct(F.xxhash64("doc_id", F.lit(i)), text.alias("text"))) for i in range(PIVOTS)]
    pivots = tables.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.array_distinct(F.array(*[d["text"] for d in drawn])).alias("pivots")
    )
    pairs = tables.join(pivots.where("texts > 1"), "bucket").select("doc_id", "traits", F.explode("pivots").alias("pivot"))
    pairs = pairs.select(
        F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b"), "traits", F.col("pivot.traits").alias("of_pivot")
    )
    near = pairs.where(_may_be_near("traits", "of_pivot", percent))
    homes = stored(near.select(F.col("b").alias("doc_id"), F.col("a").alias("home"), _differing_bits("traits", "of_pivot").alias("apart")).distinct())
    two = homes.where("doc_id != home").groupBy("doc_id").agg(
        F.array_distinct(F.array(F.min("home"), F.min_by("home", F.struct("apart", "home")))).alias("two")
    )
    first = stored(two.select("doc_id", F.explode("two").alias("home")))
    groups = linked_groups(_compared(texts, _beside_pivots(first), shingle_words, percent))
    across = stored(_across_groups(_places(homes), groups))
    final = linked_groups(groups.toDF("a", "b").unionByName(_compared(texts, across, shingle_words, percent)))

    group_of = final.select(F.col("node").alias("class_id"), "component")
    members = signed.join(classes.withColumnRenamed("doc_id", "class_id"), same_set, "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return members.join(group_of, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )

